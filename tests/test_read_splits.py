"""Test that larger tables are read with more input partitions rather than larger ones."""

from wattcurve.session import ROWS_PER_TASK_KEY
from wattcurve.sources.tables import read_table


def test_rows_per_task_do_not_grow_with_table_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_KEY, "500")
    original_conf = session.conf.getAll

    def get_max_rows_per_task(num_files: int) -> int:
        source_df = spark.range(1_000 * num_files, numPartitions=num_files).selectExpr(
            "rand(1) AS value"
        )
        source_df.write.parquet(f"{tmp_path}/{num_files}/hourly_series.parquet")
        df = read_table(session, f"{tmp_path}/{num_files}", "hourly_series")
        row_counts = (
            df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
        assert sum(count for _, count in row_counts) == 1_000 * num_files
        assert df.sparkSession is session
        return max(count for _, count in row_counts)

    cores = spark.sparkContext.defaultParallelism
    assert get_max_rows_per_task(3 * cores) == get_max_rows_per_task(9 * cores) <= 2_000
    assert session.conf.getAll == original_conf
