"""Locate corruption in WARC archive replicas by comparing Merkle trees.

A leaf hashes the records that start in one offset range, and an internal node hashes its children
in order. Ranges are fixed, so a missing record affects only its own branch. The audit starts at the
roots and descends only into nodes that differ between replicas or contain a record that fails its
checksum. The second condition catches corruption that was copied to every replica.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.session import materialize


def merkle_levels(
    records_df: DataFrame, range_bytes: int = 1 << 15, fan_out: int = 16
) -> list[DataFrame]:
    """Build a Merkle tree per replica and archive, and return the materialized levels bottom-up.

    Each node has ``replica``, ``archive``, its ``position`` in the level, its ``parent`` position,
    a ``digest``, and an ``intact`` flag covering its whole subtree. The first level holds the
    records, whose position is their offset. Duplicate rows count once, a null hash is treated as
    a distinct hash value, and rows with a null replica, archive or offset are dropped.
    """

    def materialize_level(df: DataFrame, bucket_size: int) -> DataFrame:
        return materialize(
            df.withColumn("parent", F.expr(f"position div {bucket_size}")), "merkle"
        )

    valid_df = records_df.dropna(subset=["replica", "archive", "offset"]).select(
        *("replica", "archive", "length", "record_id", "target_uri", "intact"),
        F.col("offset").alias("position"),
        F.coalesce("sha256", F.lit("")).alias("digest"),
    )
    levels = [materialize_level(valid_df, range_bytes)]
    max_leaf_position = levels[0].agg(F.max("parent")).first()[0] or 0

    children = F.sort_array(F.collect_set(F.struct("position", "digest")))
    serialized = F.transform(
        children, lambda child: F.concat_ws(":", child.position, child.digest)
    )
    while len(levels) < 2 or fan_out ** (len(levels) - 2) <= max_leaf_position:
        digest = F.sha2(F.concat_ws(",", F.lit(len(levels)), serialized), 256)
        by_parent = levels[-1].groupBy(
            "replica", "archive", F.col("parent").alias("position")
        )
        nodes_df = by_parent.agg(
            digest.alias("digest"), F.bool_and("intact").alias("intact")
        )
        levels.append(materialize_level(nodes_df, fan_out))
    return levels


def audit_replicas(
    records_df: DataFrame,
    replicas: Sequence[str],
    range_bytes: int = 1 << 15,
    fan_out: int = 16,
) -> DataFrame:
    """Return one row for each offset at which a replica is corrupt or differs from the others.

    ``records_df`` is a listing from :mod:`warc`; only the given ``replicas`` are audited. The
    expected version at an offset is chosen by majority vote, falling back to the only intact
    version. A version that fails its checksum is never chosen, even if it has a majority.

    A replica that differs from the expected version has the ``status`` ``altered``, ``missing``, or
    ``unexpected`` if no record should exist. If no version can be chosen, those that fail their
    checksum are ``corrupt`` and the rest are ``disputed``. ``length``, ``record_id`` and
    ``target_uri`` describe the expected record if there is one.

    If a replica lacks an archive, all of its records are reported missing. Inserted or deleted
    bytes shift later records, which are then missing at one offset and unexpected at another.
    Extra columns are ignored, and empty input produces an empty result.
    """
    selected_df = records_df.filter(F.col("replica").isin(*replicas))
    candidates_df, *lower_levels = reversed(
        merkle_levels(selected_df, range_bytes, fan_out)
    )
    for level_df in lower_levels:
        has_mismatch = (F.count("*") < len(replicas)) | (
            F.min("digest") != F.max("digest")
        )
        by_node = candidates_df.groupBy("archive", F.col("position").alias("parent"))
        needs_audit = has_mismatch | ~F.bool_and("intact")
        flagged_df = by_node.agg(needs_audit.alias("is_flawed")).filter("is_flawed")
        candidates_df = level_df.join(flagged_df, ["archive", "parent"], "left_semi")
    return _compare_replicas(candidates_df, replicas)


def _compare_replicas(records_df: DataFrame, replicas: Sequence[str]) -> DataFrame:
    metadata_cols = "length", "record_id", "target_uri"
    version = F.struct("intact", "digest", *metadata_cols)
    versions = F.array(
        *(F.min(F.when(F.col("replica") == name, version)) for name in replicas)
    )
    versions_df = records_df.groupBy("archive", F.col("position").alias("offset")).agg(
        versions.alias("held")
    )

    def has_majority(candidate: Column) -> Column:
        votes = F.filter(
            "held", lambda other: other.digest.eqNullSafe(candidate.digest)
        )
        return (2 * F.size(votes) > len(replicas)) & ~candidate.intact.eqNullSafe(False)

    majority = F.filter("held", has_majority)
    intact = F.filter("held", lambda v: v.intact)
    trusted = F.when(F.size(majority) > 0, majority).when(
        F.size(F.array_distinct(intact["digest"])) == 1, intact
    )
    actual = F.col("own")
    expected = F.col("trusted")[0]
    status = (
        F.when(
            F.col("trusted").isNull(),
            F.when(~actual.intact, "corrupt").otherwise("disputed"),
        )
        .when(actual.isNull() & expected.isNotNull(), "missing")
        .when(actual.isNotNull() & expected.isNull(), "unexpected")
        .when(actual.digest != expected.digest, "altered")
    )
    return (
        versions_df.withColumn("trusted", trusted)
        .select(
            "archive", "offset", "trusted", F.posexplode("held").alias("number", "own")
        )
        .filter(status.isNotNull())
        .select(
            "archive",
            "offset",
            F.lit(list(replicas))[F.col("number")].alias("replica"),
            status.alias("status"),
            *(F.coalesce(expected, actual)[name].alias(name) for name in metadata_cols),
            actual.digest.alias("sha256"),
            expected.digest.alias("expected_sha256"),
        )
    )
