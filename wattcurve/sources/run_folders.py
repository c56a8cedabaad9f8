"""Reader for past runs' output directories, ``zone_id=Z/run_id=R``, with one JSON document per file.

Each file is read whole as text and parsed later. Spark's multi-line JSON source would explode a
top-level array into rows, ignore anything after the first value, and silently skip empty files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcurve.names import ZONE
from wattcurve.operators.archive import FILE_NAMES, RUN
from wattcurve.sources import file_tree

_PATH = rf"^(.*/{ZONE}=(-?[0-9]+)/{RUN}=(-?[0-9]+))/([^/]+)$"


def read_run_folders(
    spark: SparkSession, root: str, known_runs_df: DataFrame
) -> DataFrame:
    """Return one row per run with its ``folder`` and each document's text (null if missing).

    Runs in ``known_runs_df`` are included even if they have no files. Unrecognized files and
    subdirectories are ignored.
    """
    run_dir, zone_id, run_id, basename = (
        F.regexp_extract("path", _PATH, group) for group in range(1, 5)
    )
    files_df = (
        file_tree.read_text_files(spark, root, FILE_NAMES.values())
        .filter(F.col("path").rlike(_PATH))
        .select(
            run_id.cast("bigint"), zone_id.cast("bigint"), run_dir, basename, "text"
        )
        .toDF(RUN, ZONE, "folder", "name", "text")
    )
    document_columns = [
        F.max(F.when(F.col("name") == file_name, F.col("text"))).alias(document)
        for document, file_name in FILE_NAMES.items()
    ]
    return (
        files_df.unionByName(known_runs_df.select(RUN, ZONE), allowMissingColumns=True)
        .groupBy(RUN, ZONE)
        .agg(F.max("folder").alias("folder"), *document_columns)
    )
