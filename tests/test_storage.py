"""Tests for reading inputs, writing outputs and recovering from interrupted table writes."""

import logging
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.helpers import hourly_rows, read_output_json, read_output_text
from wattcurve.plans.quality import gap_runs
from wattcurve.session import shared_folder, materialize, materialize_steps
from wattcurve.sources import tables
from wattcurve.sources.keyed_table import KeyedTable
from wattcurve.sources.series_store import by_zone_and_series, get_series_store
from wattcurve.sources.workspace import Workspace

SCHEMA = "id int, text string"


@pytest.fixture
def rows(spark):
    return lambda text_by_id: tables.create_small_dataframe(
        spark, text_by_id.items(), SCHEMA
    )


def read_as_dict(table: KeyedTable) -> dict:
    records = table.read().collect()
    assert len(records) == len(dict(records)), "a key occurs twice"
    return dict(records)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
@pytest.mark.parametrize("max_changes", [2, 50])
def test_merge_upserts_and_deletes_keys(
    spark, tmp_path, rows, file_format, max_changes
):
    seed_df = rows({1: "a", 2: "b", 3: "c"}).union(rows({3: "c"}))
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["id"], seed_df, None, file_format, max_changes
    )
    assert read_as_dict(table) == {1: "a", 2: "b", 3: "c"}

    table.merge(rows({1: None, 4: "d"}), deleted=rows({2: None}))
    assert read_as_dict(table) == {1: None, 3: "c", 4: "d"}
    table.merge(rows({2: "back"}), deleted=rows({4: None}))
    table.merge(rows({}))
    assert read_as_dict(table) == {1: None, 2: "back", 3: "c"}
    assert {row["id"] for row in table.keys_merged_since(1).collect()} == {2, 4}
    assert any(tmp_path.glob("folded-*")) == (max_changes == 2)

    table.replace(rows({9: "z"}))
    assert read_as_dict(table) == {9: "z"}


def test_uncommitted_write_is_ignored_then_overwritten(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.merge(rows({1: "a"}))
    uncommitted_dir = tmp_path / "changes-2-2"
    uncommitted_dir.mkdir()
    # Deliberately invalid Parquet to simulate an interrupted write.
    (uncommitted_dir / "part-00000.parquet").write_text("cut off")

    assert read_as_dict(table) == {1: "a"}
    table.merge(rows({2: "b"}))
    assert read_as_dict(table) == {1: "a", 2: "b"}


def test_compaction_preserves_read_results(spark, tmp_path, rows):
    def open_table(seed: dict) -> KeyedTable:
        return KeyedTable(
            spark, str(tmp_path), SCHEMA, ["id"], rows(seed), max_changes=2
        )

    for key in range(1, 6):
        open_table({0: "given"}).merge(
            rows({key: "merged"}), deleted=rows({key - 2: None})
        )

    assert sorted(path.name for path in tmp_path.glob("folded-*")) == [
        *("folded-1-2", "folded-1-4", "folded-3-4")
    ]
    result_df = open_table({0: "given", 9: "given later"}).read(with_version=True)
    assert sorted(result_df.collect()) == [
        (4, "merged", 4),
        (5, "merged", 5),
        (9, "given later", 0),
    ]


def test_large_changes_are_joined_only_with_affected_months(
    spark, tmp_path, no_broadcasts
):
    def create_series_df(points: list[tuple]):
        return tables.create_small_dataframe(
            spark, points, tables.SCHEMAS["hourly_series"]
        )

    seed_rows = [(1, "load", None, 1.0), *hourly_rows("load", [1.0] * 3_000)]
    updated_rows = [(*point[:-1], 2.0) for point in seed_rows[-30:]]
    create_series_df(seed_rows).write.parquet(str(tmp_path / "given"))
    store = get_series_store(
        Workspace(spark, tmp_path), spark.read.parquet(str(tmp_path / "given"))
    )
    store.merge(create_series_df([]))
    assert store.read().count() == len(seed_rows)

    store.merge(
        create_series_df(updated_rows), deleted=create_series_df([seed_rows.pop(1_000)])
    )
    current_df = store.read(with_copies=True)
    assert Counter(map(tuple, current_df.collect())) == Counter(
        seed_rows[:-30] + updated_rows
    )
    plan = current_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LeftAnti") == 1 and " >= " in plan.partition("LeftAnti")[2]


def test_series_are_globally_sorted_across_files(spark, tmp_path):
    input_rows = [
        row
        for zone_id in (3, 1, 2)
        for name in ("wind", "load")
        for row in hourly_rows(name, [1.0] * 5_000, zone_id=zone_id)
    ]
    shuffled_df = tables.create_small_dataframe(
        spark, input_rows, tables.SCHEMAS["hourly_series"]
    ).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        Workspace(spark, tmp_path).save("series", by_zone_and_series(shuffled_df))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    files = sorted((tmp_path / "series").glob("part-*"))
    output_rows = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) == 8 and output_rows == sorted(input_rows)


def test_series_store_rejects_duplicate_timestamps(spark, tmp_path):
    def create_series_df(values):
        return tables.create_small_dataframe(
            spark, hourly_rows("load", values), tables.SCHEMAS["hourly_series"]
        )

    store = get_series_store(Workspace(spark, tmp_path), create_series_df([1.0]))
    with pytest.raises(
        Exception, match="Repeated UTC stamp in zone 1 load 2024-01-01 00:00:00"
    ):
        store.merge(create_series_df([2.0, 3.0]).union(create_series_df([4.0])))
    assert store.version == 0
    assert [row["value"] for row in store.read().collect()] == [1.0]


def test_missing_table_raises_unless_missing_ok(spark, tmp_path):
    with pytest.raises(AnalysisException):
        tables.read_table(spark, tmp_path, "hourly_series")
    assert tables.read_table(
        spark, tmp_path, "hourly_series", missing_ok=True
    ).isEmpty()


def test_schema_validation_reports_missing_columns(spark, tmp_path):
    incomplete_table = pa.table({"zone_id": [1], "series": ["load"]})
    pq.write_table(incomplete_table, tmp_path / "hourly_series.parquet")
    with pytest.raises(tables.MissingColumnsError, match="delivery_start_utc, value"):
        tables.check_layout(spark, tmp_path, "hourly_series")


def test_save_per_zone_sorts_rows_and_overwrites_output(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    lines_df = (
        spark.range(900).repartition(5).withColumn("text", F.col("id").cast("string"))
    )
    for zone_id in (7, 8):
        workspace.save_per_zone(
            "out",
            lines_df.withColumn("zone_id", F.lit(zone_id)),
            ["text"],
            "text",
            order=["id"],
        )

    [partition_dir] = (tmp_path / "out").glob("zone_id=*")
    assert partition_dir.name == "zone_id=8"
    assert len(list(partition_dir.glob("part-*"))) > 1
    assert read_output_text(partition_dir).split() == [str(i) for i in range(900)]


def test_report_is_logged_only_when_not_empty(spark, tmp_path, rows, caplog):
    workspace = Workspace(spark, tmp_path)
    workspace.report("odd_rows", rows({}))
    assert not caplog.records
    workspace.report("odd_rows", rows({1: None}), logging.WARNING)
    assert "Odd rows" in caplog.text
    assert read_output_json(tmp_path / "reports") == [
        {"id": 1, "text": None, "level": "WARNING"}
    ]


def test_workspace_defaults_to_unique_path_under_checkpoint_dir(spark):
    first, second = Workspace(spark), Workspace(spark)
    assert first.root != second.root
    assert first.root.startswith(spark.conf.get("spark.checkpoint.dir"))


def session_without_checkpoints(master: str, warehouse: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.sql.warehouse.dir": warehouse}, sparkContext=context
    )


@pytest.mark.parametrize(
    ("master", "warehouse"), [("local", "file:/w"), ("yarn", "hdfs://w")]
)
def test_shared_folder_falls_back_to_warehouse_dir(master, warehouse):
    assert shared_folder(session_without_checkpoints(master, warehouse)) == warehouse


def test_shared_folder_rejects_local_warehouse_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_without_checkpoints("yarn", "file:/w"))


def test_read_only_job_does_not_require_shared_folder(spark, tiny_dir, monkeypatch):
    monkeypatch.delattr("wattcurve.session.shared_folder")
    assert not gap_runs(spark, tiny_dir).isEmpty()


def test_materialize_steps_keeps_only_input_and_final_table(spark):
    input_df = materialize(spark.range(3), "chain-input")
    steps = {f"chain-{i}": lambda df: df.selectExpr("id + 1 AS id") for i in range(3)}
    assert sorted(materialize_steps(input_df, steps).collect()) == [(3,), (4,), (5,)]
    remaining_dirs = Path(shared_folder(spark)).glob("wattcurve/chain-*")
    assert sorted(path.name.split("-")[1] for path in remaining_dirs) == ["2", "input"]
