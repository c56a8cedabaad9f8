"""Read and write hourly forecasts as two-column CSV, partitioned by zone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattcurve.functions.clock import format_utc
from wattcurve.names import PREDICTION, TIMESTAMP, ZONE
from wattcurve.sources.workspace import Workspace

COLUMNS = ["id", PREDICTION]


def write_submission(workspace: Workspace, name: str, forecasts_df: DataFrame) -> None:
    """Write each zone's forecasts, sorted by timestamp, with the header ``id,y_pred``."""
    df = forecasts_df.select(ZONE, TIMESTAMP, PREDICTION).withColumn(
        "id", format_utc(TIMESTAMP)
    )
    workspace.save_per_zone(name, df, COLUMNS, "csv", order=[TIMESTAMP])


def read_submission(workspace: Workspace, name: str) -> DataFrame:
    """Read the saved forecasts. A mismatched header or malformed row fails the read."""
    schema = f"id string, {PREDICTION} double, {ZONE} bigint"
    return workspace.load(name, schema, "csv").select(ZONE, *COLUMNS)
