"""Skew-tolerant joins against a lookup table with one row per join key.

Per-zone and per-series tables grow with the data, so they cannot always be broadcast. A shuffle join
would send all rows of a large zone to one task: Spark only splits a skewed join automatically if no
adjacent step groups by the same key, and in this pipeline one almost always does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcurve.session import is_broadcastable

SALT_BUCKETS = 32


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using an inner, left, semi or anti join.

    If the lookup table is within the session's broadcast threshold, Spark broadcasts it. Otherwise
    it is replicated across salt buckets and ``df`` is salted by source partition ID. This spreads
    even exact duplicates, keeps adjacent rows together, and is stable across task retries.
    Nothing groups by the salt, so Spark can still split any partitions that remain skewed.
    """
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, list(join_keys), how)
    salted_df = df.withColumn("salt", F.spark_partition_id() % SALT_BUCKETS)
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")
