"""Render each zone's data quality metrics as a Markdown report."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.functions.basic import lookup_by_key
from wattcurve.names import ALL_SERIES, SERIES, ZONE
from wattcurve.operators.coverage import (
    MIN_COVERAGE_PCT,
    QUALITY_DECIMALS,
    is_well_covered,
)
from wattcurve.operators.distribution import STATISTICS
from wattcurve.operators.gaps import imputation_note
from wattcurve.operators.quality import series_position


class _ReportItem(NamedTuple):
    column: str
    template: str

    @property
    def name(self) -> str:
        return self.column.removesuffix("_value")


_SERIES_ITEMS = [
    _ReportItem("hours_expected", "- Hours expected: %s"),
    _ReportItem("hours_present", "- Hours with a value: %s"),
    _ReportItem("coverage_pct", "- Coverage: %s%%"),
    _ReportItem("total_missing_hours", "- Hours without a row: %s"),
    _ReportItem("gaps_le2h", "- Short gaps (up to two hours): %s"),
    _ReportItem("gaps_gt2h", "- Long gaps (over two hours): %s"),
    _ReportItem("outliers", "- Outliers: %s"),
    *(
        _ReportItem(name, f"| {name.removesuffix('_value')} | %s |")
        for name in STATISTICS
    ),
]
_ALIGNMENT_ITEMS = [
    _ReportItem("common_timestamps", "- Hours in all four series: %s"),
    _ReportItem("missing_from_any", "- Hours that only some series have: %s"),
]

ITEM_COLUMNS = [ZONE, "item_no", "section", "item", "figure", "line"]


def _format_metric(metric: Column) -> Column:
    pattern = F.lit("0." + "#" * QUALITY_DECIMALS)
    return F.coalesce(F.call_function("format_number", metric, pattern), F.lit("n/a"))


def build_report_items(metrics: DataFrame) -> DataFrame:
    """Return one row per metric in each zone's report, numbered in display order.

    ``metrics`` must contain the quality metrics and distribution statistics for every series.
    """
    items = _SERIES_ITEMS + _ALIGNMENT_ITEMS
    values = F.array(*(F.col(item.column).cast("double") for item in items))
    index = F.col("index")
    is_alignment = index >= len(_SERIES_ITEMS)
    template = F.lit([item.template for item in items])[index]
    return (
        metrics.select("*", F.posexplode(values).alias("index", "figure"))
        # Emit the alignment section only once, after the last series.
        .filter(~is_alignment | (F.col(SERIES) == ALL_SERIES[-1])).select(
            ZONE,
            ((series_position() - 1) * len(_SERIES_ITEMS) + index + 1).alias("item_no"),
            F.when(is_alignment, "alignment").otherwise(F.col(SERIES)).alias("section"),
            F.lit([item.name for item in items])[index].alias("item"),
            "figure",
            F.printf(template, _format_metric(F.col("figure"))).alias("line"),
            "all_checks_passed",
        )
    )


def render_reports(items: DataFrame, run_date: date) -> DataFrame:
    """Combine each zone's items, headings and notes into one ``text`` with a fixed line count."""
    section = F.col("section")
    metric = F.col("figure")

    def format_yes_no(condition: Column) -> Column:
        return F.when(condition, "yes").otherwise("no")

    headings = {
        "hours_expected": F.format_string("\n## %s\n\n### Coverage", section),
        "total_missing_hours": "\n### Gaps",
        "outliers": "\n### Outliers",
        "mean": "\n### Distribution\n\n| Statistic | Value |\n|---|---|",
        "common_timestamps": "\n## Alignment",
    }
    low_coverage_template = f"- Flagged as below {MIN_COVERAGE_PCT:g}%%: %s"
    notes = {
        "coverage_pct": F.format_string(
            low_coverage_template, format_yes_no(~is_well_covered(metric))
        ),
        "gaps_gt2h": F.format_string("- Note: %s", imputation_note(section)),
        "outliers": "- Note: Outliers are reported but stay in the data.",
        "missing_from_any": F.format_string(
            "- Aligned: %s", format_yes_no(metric == 0)
        ),
    }
    item_text = F.concat_ws(
        "\n", lookup_by_key("item", headings), "line", lookup_by_key("item", notes)
    )
    sorted_items = F.sort_array(
        F.collect_list(F.struct("item_no", item_text.alias("passage")))
    )
    report_header = F.format_string(
        f"# Data quality of zone %s\n\n- Run date: {run_date}\n- All checks passed: %s",
        ZONE,
        format_yes_no(F.col("all_checks_passed")),
    )
    return (
        items.groupBy(ZONE, "all_checks_passed")
        .agg(sorted_items["passage"].alias("passages"))
        .select(ZONE, F.concat_ws("\n", report_header, "passages").alias("text"))
    )
