"""The corpus table reader and the key used to join results back to their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_KEY_COL = "document"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def document_key(*extra_cols: str) -> Column:
    """Build a composite key from ``doc_id`` and a hash of ``text`` and any ``extra_cols``.

    Keys sort by id, nulls first. Duplicate rows share a key, so they count once and get the same
    result. Rows with the same or a null id but different text remain separate documents.
    """
    return F.struct("doc_id", F.xxhash64("text", *extra_cols).alias("content")).alias(
        DOCUMENT_KEY_COL
    )
