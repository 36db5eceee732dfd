"""A tiny made-up review dataset (invented businesses, users and reviews, not real
data) with the edge cases the jobs must handle, written as the raw Parquet tables."""

from __future__ import annotations

import os

from revstar.schemas import RAW_SCHEMAS

_ATTR_B2 = {"BikeParking": "True", "HasTV": "True", "Music": "{'dj': False}"}

BUSINESS = [
    ("b1", "Fish House", "1 A St", "Toronto", "ON", "M1M 1M1", 43.65, -79.38, 4.5, 10, 1,
     {"BikeParking": "True", "HasTV": "False"}, "Restaurants, Seafood"),
    ("b2", "Bar Two", "", "Toronto", "ON", "", 43.7, -79.4, 3.0, 5, 1, _ATTR_B2, "Restaurants,Bars"),
    ("b3", "Closed", "3 C St", "Toronto", "ON", "", 43.6, -79.3, 2.0, 1, 0, None, None),
    ("b4", "Sea", "4 D St", "Scottsdale", "AZ", "85251", 33.5, -111.9, 5.0, 2, 1, {"HasTV": "None"},
     "Seafood"),
    ("b5", "Pub", "5 E St", "Toronto", "ON", "", 0.0, 0.0, 0.0, 0, 0, {"HasTV": "True"}, "Bars"),
    # An exact repeated export line.
    ("b5", "Pub", "5 E St", "Toronto", "ON", "", 0.0, 0.0, 0.0, 0, 0, {"HasTV": "True"}, "Bars"),
]

REVIEWS = [
    ("r1", 1, "b1", "u1", 5.0, 1, 0, 0, "Great fish, great view", "2020-03-01 03:00:00"),
    ("r2", 2, "b1", "u2", 3.0, 0, 0, 0, "The soup", "2020-07-01 03:59:59"),
    ("r3", 3, "b2", "u1", 1.0, 0, 0, 0, "the soup was cold", "2020-07-01 04:00:00"),
    ("r4", 4, "b4", "u3", 5.0, 0, 0, 0, "Great", "2020-11-15 12:00:00"),
    ("r5", 5, "b2", "u2", 5.0, 0, 0, 0, "", "2020-12-15 12:00:00"),
]

USERS = [
    ("u1", "Ann", "2015-01-01 00:00:00", "u2, u3", ""),
    ("u2", "Bo", "2016-02-02 00:00:00", "u1", "2018"),
    ("u3", "Cy", "not a time", "None", "20,20"),
]

STOP_WORDS = [("the",), ("was",)]
LEXICON = [("great", 3.1, 0.5), ("cold", -0.5, 0.4), ("good", 1.9, 0.6), ("bad", -2.5, 0.6)]
COORD_PATCH = [("b1", 43.1, -79.1), ("b2", None, None), ("b3", 1.0, 1.0), ("b3", 2.0, 2.0),
               ("zz", 5.0, 5.0), ("b1", 43.1, -79.1)]
WORD_VECTORS = [("great", 0, [1.0, 0.0]), ("fish", 1, [0.0, 1.0]), ("great", 2, [2.0, 2.0])]


def write_source(spark, folder: str) -> str:
    tables = {
        "business_raw": BUSINESS, "review_raw": REVIEWS, "user_raw": USERS,
        "stop_words": STOP_WORDS, "lexicon": LEXICON, "coord_patch": COORD_PATCH,
        "word_vectors": WORD_VECTORS,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
