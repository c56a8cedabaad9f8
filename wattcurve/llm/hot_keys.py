"""Join per-key aggregates back to rows when the join key may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcurve.session import is_broadcastable

_SALT = "_salt"


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (one row per key) without sending a hot key to a single task.

    A lookup table within the session's broadcast threshold is joined directly. Otherwise ``df`` is
    salted by a hash of ``salt_by`` across all shuffle partitions. Each lookup row is replicated
    only for the salts that occur with its key, so rare keys do not fan out. ``df`` is read twice,
    so materialize it first.
    """
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, list(join_keys), how)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn(_SALT, F.pmod(F.hash(salt_by), F.lit(num_salts)))
    salted_lookup_df = (
        salted_df.select(*join_keys, _SALT).distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, _SALT], how).drop(_SALT)
