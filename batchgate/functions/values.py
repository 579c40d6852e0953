"""Column expressions for typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def is_finite(value: Column | str) -> Column:
    """Return whether a double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def set_fingerprint(*columns: Column | str) -> Column:
    """Aggregate a group of distinct rows into a short, order-independent fingerprint string.

    The fingerprint combines the row count with a 128-bit hash, so sets of any size can be
    compared without collecting them, and partial aggregation runs before the shuffle.
    """
    hash_halves = (
        F.bit_xor(F.xxhash64(F.lit(seed), *columns)) for seed in ("left", "right")
    )
    return F.format_string("%x:%x:%x", F.count("*"), *hash_halves)
