"""Column expressions shared by the jobs.  All are built-in Spark functions, so they
run inside whole-stage code generation with no Python on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WALL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SOURCE_ZONE = "UTC"
LOCAL_ZONE = "America/New_York"

# Leading or trailing Unicode white space (tabs and line breaks included).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space, as ``str.strip`` does."""
    return F.regexp_replace(col(c), _OUTER_SPACE, "")


def city_key(c="city") -> Column:
    """The grouping key of a city: lower-cased, spaces kept."""
    return F.lower(col(c))


def parse_wall_time(c, fmt: str = WALL_TIME_FORMAT) -> Column:
    """Parse text as a timestamp without time zone; text that does not parse is null."""
    c = col(c)
    valid = F.try_to_timestamp(c, F.lit(fmt)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(c, F.lit(fmt)))


def utc_to_local(c, zone: str = LOCAL_ZONE, fmt: str = WALL_TIME_FORMAT) -> Column:
    """UTC wall-time text to the wall time of ``zone``, daylight saving included."""
    return F.convert_timezone(F.lit(SOURCE_ZONE), F.lit(zone), parse_wall_time(c, fmt))


def unit_hash(seed: str, key) -> Column:
    """A reproducible number in [0, 1): the first 32 bits of md5(seed || key)."""
    digest = F.md5(F.concat(F.lit(seed), col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(2**32))


def hash_bucket(seed: str, key, buckets: int) -> Column:
    """The first 32 bits of md5(seed || key), modulo ``buckets``."""
    digest = F.md5(F.concat(F.lit(seed), col(key)))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def code_points(c) -> Column:
    """Number of Unicode code points of a string; 0 for null."""
    return F.coalesce(F.length(col(c)), F.lit(0))


def star_label(stars="stars") -> Column:
    """1 for a positive review (more than three stars), else 0; null stars give 0."""
    return F.when(col(stars) > 3, 1).otherwise(0).cast("int")


def fixed_decimals(c, digits: int = 8) -> Column:
    """A double as text with exactly ``digits`` decimals, correctly rounded from the
    double's exact binary value (as C ``printf`` does); null stays null.
    """
    return F.call_function("format_number", col(c), F.lit("0." + "0" * digits))
