"""Jobs that turn hourly forecasts into fair values and trading signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattcurve.models.forest import Forest, ZoneSizes
from wattcurve.names import HOLDOUT, HOUR_OF_DAY, LOCAL_DATE, ORIGIN, TIMESTAMP, ZONE
from wattcurve.operators import (
    bands,
    curve,
    features,
    outlook,
    products,
    quality,
    quotes,
    scenario,
)
from wattcurve.operators.coverage import zone_verdicts
from wattcurve.operators.curve import CONFIDENCE_LEVELS, FORECAST_DATE, VERDICT_COLUMNS
from wattcurve.plans import modelling
from wattcurve.plans.features import load_feature_table
from wattcurve.plans.quality import load_summaries
from wattcurve.run import RunContext
from wattcurve.session import run_concurrently, materialize

MODEL_CURVE = "curve/model"
INCUMBENT_CURVE = "curve/incumbent"
VIEWS = f"{MODEL_CURVE}/views"
DOCUMENTS = f"{MODEL_CURVE}/documents"

_VALUE_COLUMNS = [*products.PRODUCTS, *CONFIDENCE_LEVELS]


def _publish_views(
    run: RunContext, views: DataFrame, folder: str, report_name: str
) -> DataFrame:
    """Save the curve views and their JSON documents, and report zones without a view."""
    workspace = run.workspace
    views = workspace.save(f"{folder}/views", views)
    run_concurrently(
        run.spark,
        lambda: workspace.save(
            f"{folder}/documents", curve.curve_documents(views), "json"
        ),
        lambda: workspace.report(
            report_name, run.zones.select(ZONE).join(views, ZONE, "left_anti")
        ),
    )
    return views


def _score_with_scenarios(
    forest: Forest, hours: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return forecasts for the input hours and for their scenario week.

    The models are larger than the input, so both sets share one model read and shuffle.
    """
    combined_df = hours.unionByName(
        scenario.scenario_week(hours), allowMissingColumns=True
    )
    passthrough_cols = [ZONE, TIMESTAMP, LOCAL_DATE, HOUR_OF_DAY, "day_ahead"]
    scored = materialize(
        forest.predict(combined_df, passthrough_cols, ZoneSizes.of(hours)),
        "curve-forecasts",
    )
    is_scenario = scored["day_ahead"].isNotNull()
    return scored.filter(~is_scenario).drop("day_ahead"), scored.filter(is_scenario)


def run_curve_stage(run: RunContext) -> DataFrame:
    """Build every zone's curve view from the saved quality, feature and model stage outputs."""
    summaries, scores = run_concurrently(
        run.spark,
        lambda: load_summaries(run),
        lambda: modelling.load_validation_scores(run),
    )
    rmse = scores.select(ZONE, scores["validation.rmse"].alias("validation_rmse"))
    zone_status = quality.summary_verdicts(summaries).join(rmse, ZONE, "left")

    forest = modelling.load_forest(run)
    holdout = features.usable_rows(load_feature_table(run).read(), run.zones, HOLDOUT)
    trimmed_holdout = outlook.trim_to_common_end(holdout, zone_status)
    forecasts, scenario_forecasts = _score_with_scenarios(forest, trimmed_holdout)
    banded_forecasts = bands.with_bands(
        forecasts, modelling.load_residual_bands(run), modelling.BAND_KEY
    )

    model_outlook = outlook.Outlook(banded_forecasts, zone_status)
    views = curve.curve_views(
        model_outlook, run.table("market_quotes"), run.zones, run.settings
    )
    views = curve.with_scenarios(views, scenario.horizon_values(scenario_forecasts))
    return _publish_views(run, views, MODEL_CURVE, "zones_without_forecast_day")


def load_curve_documents(run: RunContext) -> DataFrame:
    """Load the curve documents, one row per zone, running the curve stage first if missing."""
    if not run.workspace.has(DOCUMENTS):
        run_curve_stage(run)
    return run.workspace.load(
        DOCUMENTS, f"{ZONE} bigint, {curve.DOCUMENT_FIELDS}", "json"
    )


def curve_view(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute per-zone fair values, confidence, scenarios, flags and signal from the saved model."""
    views = run_curve_stage(RunContext(spark, data_dir, **options))
    day_cols = [ZONE, FORECAST_DATE, "hours", ORIGIN]
    return views.select(
        *day_cols, *_VALUE_COLUMNS, *curve.SCENARIO_VALUES, *VERDICT_COLUMNS
    )


def _incumbent_outlook(run: RunContext) -> outlook.Outlook:
    panel = run.panel
    forecasts = run.table("price_forecasts")
    save = run.workspace.save
    incumbent_bands, qa_results = run_concurrently(
        run.spark,
        lambda: save(
            f"{INCUMBENT_CURVE}/bands", outlook.incumbent_bands(panel, forecasts)
        ),
        lambda: save(f"{INCUMBENT_CURVE}/verdicts", zone_verdicts(panel)),
    )
    return outlook.incumbent_outlook(forecasts, incumbent_bands, qa_results, run.zones)


def incumbent_fair_values(run: RunContext) -> DataFrame:
    return quotes.fair_values(_incumbent_outlook(run), run.settings.signal)


def curve_view_from_forecasts(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Build each zone's curve view from the incumbent's forecasts, without training a model."""
    run = RunContext(spark, data_dir, **options)
    market_quotes = run.table("market_quotes")
    views = curve.curve_views(
        _incumbent_outlook(run), market_quotes, run.zones, run.settings
    )
    views = _publish_views(run, views, INCUMBENT_CURVE, "zones_without_incumbent_day")
    return views.select(ZONE, FORECAST_DATE, "hours", *_VALUE_COLUMNS, *VERDICT_COLUMNS)


def _signalled_quotes(run: RunContext, fair_values: DataFrame) -> DataFrame:
    fair_values = run.workspace.save(f"{INCUMBENT_CURVE}/days", fair_values)
    return quotes.with_signals(run.table("market_quotes").distinct(), fair_values)


def quote_signals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Derive each quote's signal (buy, sell, neutral or suppressed) from its baseload fair value."""
    run = RunContext(spark, data_dir, **options)
    signals = _signalled_quotes(run, incumbent_fair_values(run))
    signal_cols = ["fair_value", "threshold_eur_mwh", "edge_eur_mwh", "signal"]
    return signals.select("quote_id", *quotes.QUOTE_DAY_KEY, *signal_cols)


def signal_backtest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Backtest each zone's buy and sell signals, reporting wins and gains at realised prices."""
    run = RunContext(spark, data_dir, **options)
    fair_values = quotes.with_realised(incumbent_fair_values(run), run.panel)
    return quotes.backtest(_signalled_quotes(run, fair_values))


def daily_products(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute baseload, peak, off-peak and spread fair values per model and delivery day."""
    run = RunContext(spark, data_dir, **options)
    return products.daily_products(run.table("price_forecasts"), run.zones)


def period_products(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute realised weekly and monthly baseload, peak, off-peak and spread prices."""
    return products.period_products(RunContext(spark, data_dir, **options).panel)
