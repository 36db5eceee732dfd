"""Declared schemas of the raw inputs and the normalised tables."""

from pyspark.sql import types as T

BUSINESS_RAW = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("categories", T.StringType()),
])

USER_RAW = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("member_since", T.StringType()),
    T.StructField("friends", T.StringType()),
    T.StructField("elite", T.StringType()),
])

REVIEW_RAW = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("cool", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
])

COORD_PATCH = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

WORD_VECTORS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("vec", T.ArrayType(T.FloatType())),
])

STOP_WORDS = T.StructType([T.StructField("token", T.StringType())])

LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("sd", T.DoubleType()),
])

RAW_SCHEMAS = {
    "business_raw": BUSINESS_RAW,
    "user_raw": USER_RAW,
    "review_raw": REVIEW_RAW,
    "coord_patch": COORD_PATCH,
    "word_vectors": WORD_VECTORS,
    "stop_words": STOP_WORDS,
    "lexicon": LEXICON,
}

# Scalar columns of the business table, in stored order.
BUSINESS_COLUMNS = [
    "business_id", "name", "address", "city", "state", "postal_code",
    "latitude", "longitude", "stars", "review_count", "is_open",
]

# Columns of the review table, in stored order.
REVIEW_COLUMNS = [
    "review_id", "line_no", "business_id", "user_id", "stars",
    "useful", "funny", "cool", "text", "date",
]

# The eighteen attribute keys turned into boolean flags, in output order.
ATTRIBUTE_KEYS = [
    "BusinessAcceptsBitcoin", "BusinessAcceptsCreditCards", "DogsAllowed",
    "WheelchairAccessible", "AcceptsInsurance", "Open24Hours", "Corkage",
    "BikeParking", "HasTV", "RestaurantsDelivery", "Music", "Smoking",
    "HappyHour", "GoodForKids", "RestaurantsTakeOut", "OutdoorSeating",
    "DriveThru", "CoatCheck",
]

# The first four keys are stored with a lower-case first letter.
_RENAMED = 4
FLAG_COLUMNS = [
    (k[0].lower() + k[1:]) if i < _RENAMED else k for i, k in enumerate(ATTRIBUTE_KEYS)
]

# Review-table columns and types as stored.
REVIEW_TABLE = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("cool", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
])
