"""Tests for the model and curve jobs on the sample tables, sharing one trained model."""

import csv
import json

import numpy as np
import pandas as pd
import pytest

from tests.helpers import query, load_usable_rows, read_output_json, read_output_text
from wattcurve.operators import scenario
from wattcurve.operators.features import MODEL_INPUTS
from wattcurve.plans import (
    archive,
    challenge,
    curve,
    ingestion_sql,
    modelling,
    quality,
    quality_sql,
)
from wattcurve.plans.commentary import daily_commentary
from wattcurve.run import RunContext
from wattcurve.streaming import results_sql
from wattcurve.streaming.scoring import stream_price_scoring

STAMP = "delivery_start_utc"
KEY = ["zone_id", STAMP]


def to_sorted_pandas(df, *sort_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def approx_mae_rmse(errors: pd.Series) -> list:
    return pytest.approx(
        [errors.abs().mean(), np.sqrt((errors**2).mean())], nan_ok=True
    )


def assert_beats_seasonal_naive(df: pd.DataFrame) -> None:
    model_errors = abs(df.target - df.y_pred)
    naive_errors = abs(df.target - df.da_price_lag_168h)
    assert model_errors.mean(skipna=False) < 0.8 * naive_errors.mean()


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("model")


@pytest.fixture(scope="module")
def metrics(spark, sample_dir, output) -> pd.DataFrame:
    return to_sorted_pandas(
        modelling.train_and_evaluate(spark, sample_dir, output_dir=output), "zone_id"
    )


@pytest.fixture(scope="module")
def saved(spark, sample_dir, output, metrics):
    """Return a function that runs a job against the model stage's saved outputs."""
    return lambda job, *sort_cols: to_sorted_pandas(
        job(spark, sample_dir, output_dir=output), *sort_cols
    )


@pytest.fixture(scope="module")
def usable(sample_dir) -> pd.DataFrame:
    return load_usable_rows(sample_dir)


@pytest.fixture(scope="module")
def scored(spark, sample_dir, usable) -> pd.DataFrame:
    """Score validation and holdout rows with a separately trained model and add P10/P90 bands."""
    forecasts = to_sorted_pandas(
        modelling.extra_trees_per_zone(spark, sample_dir), *KEY
    )
    df = usable.merge(forecasts[[*KEY, "train_rows", "y_pred"]]).eval(
        "miss = target - y_pred"
    )
    by_hour = df[df.split == "validation"].groupby(["zone_id", "hour_of_day"]).miss
    bands = pd.DataFrame({"low": by_hour.quantile(0.1), "high": by_hour.quantile(0.9)})
    df = df.merge(bands.reset_index(), how="left")
    return df.assign(p10_band=df.y_pred + df.low, p90_band=df.y_pred + df.high)


def test_every_trained_zone_is_forecast_within_training_target_range(usable, scored):
    train_stats = (
        usable[usable.split == "train"]
        .groupby("zone_id")
        .target.agg(["size", "min", "max"])
    )
    zone_stats = train_stats.loc[scored.zone_id].reset_index()
    assert (
        len(scored)
        == (usable.zone_id.isin(train_stats.index) & (usable.split != "train")).sum()
    )
    assert (scored.train_rows == zone_stats["size"]).all()
    assert scored.y_pred.between(zone_stats["min"], zone_stats["max"]).all()
    assert_beats_seasonal_naive(scored)


def test_metrics_match_forecast_errors(metrics, scored):
    assert (metrics.groupby("zone_id").label.nunique() == 4).all()
    for row in metrics.itertuples():
        forecaster, split = row.label.split("_")
        split_df = scored[(scored.zone_id == row.zone_id) & (scored.split == split)]
        errors = (
            split_df.miss if forecaster == "model" else split_df.target.diff(168)
        ).dropna()
        prices = split_df.target[errors.index]
        daily_errors = errors.groupby(split_df.delivery_date_local[errors.index]).mean()
        high_tail = errors[prices >= prices.quantile(0.9)]
        low_tail = errors[prices <= prices.quantile(0.1)]
        error_groups = [high_tail, low_tail, daily_errors]

        assert row.n_samples == len(errors)
        assert [row.mae, row.rmse] == approx_mae_rmse(errors)
        assert [
            row.tail_mae_high,
            row.tail_mae_low,
            row.daily_baseload_mae,
        ] == pytest.approx([group.abs().mean() for group in error_groups], nan_ok=True)


def test_model_stage_writes_outputs(metrics, scored, output):
    [document] = [
        row for row in read_output_json(output / "model/metrics") if row["zone_id"] == 1
    ]
    holdout = metrics.query("zone_id == 1 and label == 'model_holdout'").iloc[0]
    assert document["extra_trees_holdout"]["mae"] == round(holdout.mae, 4)
    summary = document["rolling_validation_summary"]
    assert summary["n_folds"] == len(summary["folds"]) > 0
    mean_mae = np.mean([fold["model_mae"] for fold in summary["folds"]])
    assert summary["model_mae_mean"] == pytest.approx(mean_mae, abs=1e-4)

    lines = read_output_text(output / "model/submission/zone_id=1").splitlines()
    predictions = [float(line.split(",")[1]) for line in lines if line != "id,y_pred"]
    assert (
        predictions
        == scored.query("zone_id == 1 and split == 'holdout'").y_pred.tolist()
    )
    assert pd.read_parquet(output / "model/forecast_vs_actual").hours.sum() == len(
        scored
    )


@pytest.mark.parametrize("job", [modelling.predict_holdout, stream_price_scoring])
def test_saved_model_reproduces_forecasts(saved, scored, job):
    actual = saved(job, *KEY)
    expected = scored[scored.split == "holdout"][actual.columns].reset_index(drop=True)
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-12)
    assert_beats_seasonal_naive(actual)


def test_forecast_vs_actual_contains_daily_means(saved, scored):
    group_cols = ["zone_id", "split", "delivery_date_local"]
    daily_df = saved(modelling.model_forecast_vs_actual, *group_cols)
    expected = scored.groupby(group_cols)
    assert daily_df.actual_mean.tolist() == pytest.approx(
        expected.target.mean().tolist()
    )
    assert daily_df.forecast_mean.tolist() == pytest.approx(
        expected.y_pred.mean().tolist()
    )


def test_fundamentals_have_higher_importance_than_calendar_features(saved, usable):
    ranking = saved(modelling.feature_importance, "importance_rank").set_index(
        "feature"
    )
    assert ranking.importance_rank.tolist() == list(range(1, 15))
    assert ranking.importance.is_monotonic_decreasing
    assert (
        ranking.importance[MODEL_INPUTS[7:12]].sum()
        > ranking.importance[MODEL_INPUTS[:7]].sum()
    )
    assert set(ranking.train_rows) == {(usable.split == "train").sum()}


def test_scenario_values_match_scoring_full_horizon(spark, sample_dir, output, saved):
    run = RunContext(spark, sample_dir, output)
    holdout = modelling.load_usable_rows(run).where("split = 'holdout'")
    scenario_df = scenario.repeat_template_day(holdout, 30)
    month_df = modelling.load_forest(run).predict(scenario_df, [*KEY, "day_ahead"])
    month_df = to_sorted_pandas(month_df, *KEY)

    fair_values = saved(modelling.scenario_fair_values, "zone_id")
    assert len(fair_values) == 2 * month_df.zone_id.nunique()
    for row in fair_values.itertuples():
        horizon_df = month_df[
            (month_df.zone_id == row.zone_id) & (month_df.day_ahead <= row.horizon_days)
        ]
        assert row.baseload_eur_mwh == pytest.approx(horizon_df.y_pred.mean())
        assert (row.scored_hours, row.template_end) == (
            len(horizon_df),
            horizon_df[STAMP].max(),
        )


def test_curve_view_matches_forecasts(sample_dir, output, saved, scored):
    views = saved(curve.curve_view, "zone_id")
    checks = (
        query(sample_dir, quality_sql.QUALITY_CHECKS)
        .to_pandas()
        .drop_duplicates("zone_id")
    )
    holdout = scored[scored.split == "holdout"].merge(checks, on="zone_id")
    covered_df = holdout[~(holdout[STAMP] > holdout.common_end)]
    assert set(views.zone_id) == set(covered_df.zone_id)

    for view in views.itertuples():
        zone_df = covered_df[covered_df.zone_id == view.zone_id]
        day_df = zone_df[
            zone_df.delivery_date_local == zone_df.delivery_date_local.min()
        ]
        peak = day_df.y_pred[day_df.hour_of_day.between(9, 19)].mean()
        p10 = zone_df.p10_band.mean()
        p90 = zone_df.p90_band.mean()
        assert (view.forecast_date, view.hours) == (
            day_df.delivery_date_local.iloc[0],
            len(day_df),
        )
        assert view.forecast_origin_utc == day_df.forecast_origin_utc.iloc[0]
        assert [
            view.da_baseload_eur_mwh,
            view.da_peak_eur_mwh,
            view.confidence_p10_eur_mwh,
            view.confidence_p90_eur_mwh,
        ] == pytest.approx([day_df.y_pred.mean(), peak, p10, p90], nan_ok=True)
        assert view.qa_failed == (not day_df.all_checks_passed.iloc[0])
        assert view.wide_confidence_band == (p90 - p10 > 30)

    documents = read_output_json(output / "curve/model/documents")
    assert (
        sorted(document["zone_id"] for document in documents) == views.zone_id.tolist()
    )
    for document in documents:
        assert document["production"]["output_type"] == "PRODUCTION"
        assert document["scenario"]["output_type"] == "SCENARIO_FAIR_VALUE"
        assert document["scenario"]["month_ahead_baseload_eur_mwh"] is not None
    skipped_zones = read_output_json(output / "reports/zones_without_forecast_day")
    assert {row["zone_id"] for row in skipped_zones} == set(checks.zone_id) - set(
        views.zone_id
    )


def test_curve_view_products_scenarios_and_signal(
    spark, sample_dir, output, saved, scored
):
    views = saved(curve.curve_view, "zone_id")
    common_ends = (
        query(sample_dir, quality_sql.QUALITY_CHECKS)
        .to_pandas()
        .groupby("zone_id")
        .common_end
    )
    holdout = scored[scored.split == "holdout"]
    covered_df = holdout[~(holdout[STAMP] > holdout.zone_id.map(common_ends.max()))]
    quotes = pd.read_parquet(f"{sample_dir}/market_quotes.parquet").dropna(
        subset="price_eur_mwh"
    )
    quotes = quotes.sort_values(["quoted_at", "quote_id"])

    days_ahead = pd.Series(range(1, 31), name="ahead")
    month_df = covered_df.groupby("zone_id").tail(24).merge(days_ahead, "cross")
    weekday = (month_df.day_of_week + month_df.ahead) % 7
    angle = weekday * 2 * np.pi / 7
    month_df = month_df.assign(
        day_sin=np.sin(angle), day_cos=np.cos(angle), is_weekend=weekday // 5
    )
    features_df = spark.createDataFrame(month_df[[*KEY, "ahead", *MODEL_INPUTS]])
    model = modelling.load_forest(RunContext(spark, sample_dir, output))
    month_df = to_sorted_pandas(
        model.predict(features_df, ["zone_id", "ahead"]), "zone_id"
    )

    for view in views.itertuples():
        day_df = covered_df.query(
            "zone_id == @view.zone_id & delivery_date_local == @view.forecast_date"
        )
        is_peak = day_df.hour_of_day.between(9, 19)
        scenario_df = month_df[month_df.zone_id == view.zone_id]
        expected = {
            "da_offpeak_eur_mwh": day_df.y_pred[~is_peak].mean(),
            "peak_base_spread_eur_mwh": day_df.y_pred[is_peak].mean()
            - day_df.y_pred.mean(),
            "week_ahead_baseload_eur_mwh": scenario_df.y_pred[
                scenario_df.ahead <= 7
            ].mean(),
            "month_ahead_baseload_eur_mwh": scenario_df.y_pred.mean(),
            "quote_id": np.nan,
            "edge_eur_mwh": np.nan,
        }
        signal = "NO_QUOTE_PROVIDED"
        zone_quotes = quotes.query(
            "zone_id == @view.zone_id & delivery_date == @view.forecast_date"
        )
        for quote in zone_quotes.tail(1).itertuples():
            expected["quote_id"] = quote.quote_id
            if view.qa_failed or view.wide_confidence_band:
                signal = "MANUAL_REVIEW"
            elif quote.product != "DA_BASELOAD":
                signal = "PRODUCT_MISMATCH"
            else:
                errors = scored.query(
                    "zone_id == @view.zone_id & split == 'validation'"
                ).miss
                edge = expected["edge_eur_mwh"] = (
                    day_df.y_pred.mean() - quote.price_eur_mwh
                )
                exceeds_threshold = (
                    abs(edge) > (np.sqrt((errors**2).mean()) if len(errors) else 10) / 2
                )
                signal = (
                    ("BUY" if edge > 0 else "SELL") if exceeds_threshold else "NEUTRAL"
                )
        actual = {name: getattr(view, name) for name in expected}
        assert (view.signal, actual) == (signal, pytest.approx(expected, nan_ok=True))
    assert views.edge_eur_mwh.notna().any()


def test_next_day_forecast_uses_stored_and_landed_fundamentals(
    sample_dir, saved, scored
):
    forecasts = saved(modelling.forecast_next_day, *KEY)
    stored_df = pd.read_parquet(f"{sample_dir}/hourly_series.parquet").drop_duplicates()
    landed_df = query(sample_dir, ingestion_sql.HOURLY_RESAMPLE).to_pandas()
    assert set(forecasts.zone_id) >= set(scored.zone_id)

    for zone_id, zone_df in forecasts.groupby("zone_id"):

        def get_zone_series(df: pd.DataFrame, name: str) -> pd.Series:
            series_df = df[(df.zone_id == zone_id) & (df.series == name)]
            return series_df.set_index(STAMP).value.sort_index()

        prices = get_zone_series(stored_df, "da_prices")
        prices = prices[: prices.last_valid_index()]
        hours = pd.date_range(prices.index[-1].floor("h"), periods=25, freq="h")[1:]
        prices = prices.reindex(prices.index.union(hours))
        expected = {f"da_price_lag_{lag}h": prices.shift(lag) for lag in (24, 168)}
        for name in ("load", "wind", "solar"):
            stored = get_zone_series(stored_df, name)
            landed = get_zone_series(landed_df, name)
            extended = stored.combine_first(
                landed[~(landed.index <= stored.index.max())]
            )
            expected[f"{name}_forecast_mw"] = extended.ffill(limit=2)
        assert zone_df[STAMP].tolist() == hours.tolist()
        for name, values in expected.items():
            np.testing.assert_allclose(zone_df[name], values.reindex(hours), rtol=1e-9)

    assert (forecasts.inputs_complete == forecasts.y_pred.notna()).all()
    band_widths = (forecasts.p90_band - forecasts.p10_band).dropna().round(6)
    assert (
        len(band_widths) and band_widths.isin((scored.high - scored.low).round(6)).all()
    )
    actuals = (
        query(sample_dir, results_sql.CURRENT_PRICES).to_pandas().eval("target = value")
    )
    assert_beats_seasonal_naive(
        forecasts.merge(actuals, on=KEY).dropna(subset=["target", "y_pred"])
    )


def test_archiving_is_idempotent_and_reproduces_signals(
    sample_dir, output, saved, metrics
):
    views = saved(curve.curve_view, "zone_id").set_index("zone_id")
    new_runs = saved(archive.archive_finished_run, "zone_id").set_index("zone_id")
    assert saved(archive.archive_finished_run, "zone_id").equals(new_runs.reset_index())
    saved(quality.qa_summary_documents, "zone_id")
    assert saved(archive.archive_finished_run, "zone_id").equals(new_runs.reset_index())

    prior_runs = pd.read_parquet(f"{sample_dir}/run_archive.parquet")
    archive_df = pd.read_parquet(output / "archive/run_archive.parquet")
    assert archive_df.run_id.is_unique and len(archive_df) == len(prior_runs) + len(
        new_runs
    )
    assert len(archive_df.merge(prior_runs)) == len(prior_runs)
    assert (
        new_runs.zone_runs.sub(prior_runs.zone_id.value_counts(), fill_value=0)[
            new_runs.index
        ]
        == 1
    ).all()
    assert set(new_runs.curve_doc.dropna()) == set(
        read_output_text(output / curve.DOCUMENTS).splitlines()
    )

    assert (new_runs.qa_status == "OK").all()
    for status_col, zones in {
        "metrics_status": metrics.zone_id,
        "curve_status": views.index,
    }.items():
        assert (
            new_runs[status_col]
            == np.where(new_runs.index.isin(zones), "OK", "MISSING")
        ).all()
    signals = saved(archive.archived_run_signals, "run_id").set_index("run_id")
    rmse = (
        metrics.query("label == 'model_validation'")
        .set_index("zone_id")
        .rmse.fillna(10)
    )
    for df in (new_runs.loc[views.index], signals.loc[new_runs.run_id[views.index]]):
        assert df.signal.tolist() == views.signal.tolist()
        assert np.allclose(df.threshold_eur_mwh, rmse[views.index] / 2, atol=1e-4)


def test_daily_commentary_context_matches_curve_view(saved, metrics):
    views = saved(curve.curve_view, "zone_id")
    commentary = saved(daily_commentary, "zone_id")
    context = pd.DataFrame(map(json.loads, commentary.context_json))
    validation_mae = (
        metrics[metrics.label == "model_validation"]
        .set_index("zone_id")
        .mae[commentary.zone_id]
    )
    assert context.forecast_date.tolist() == views.forecast_date.astype(str).tolist()
    assert np.allclose(
        context.da_baseload_forecast_eur_mwh, views.da_baseload_eur_mwh, atol=1e-4
    )
    assert np.allclose(context.recent_mae_eur_mwh, validation_mae, atol=1e-4)


def test_backtest_folds_use_expanding_training_window(saved, usable, output):
    folds = saved(modelling.rolling_refit_backtest, "zone_id", "fold_start")
    for fold in folds.itertuples():
        zone_df = usable[usable.zone_id == fold.zone_id]
        dates = zone_df[STAMP].dt.date
        fold_df = zone_df[(dates >= fold.fold_start) & (dates <= fold.fold_end)]
        assert (fold.train_rows, fold.n_samples) == (
            (dates < fold.fold_start).sum(),
            len(fold_df),
        )
        assert [fold.naive_mae, fold.naive_rmse] == approx_mae_rmse(
            fold_df.target.diff(168)
        )
    comparable_folds = folds.dropna()
    assert comparable_folds.model_mae.mean() < 0.8 * comparable_folds.naive_mae.mean()

    summaries = read_output_json(output / "experiments/refit_summary")
    fold_counts = {summary["zone_id"]: summary["n_folds"] for summary in summaries}
    assert fold_counts == folds.zone_id.value_counts().to_dict()


def test_challenger_is_evaluated_on_same_holdout_as_current_model(
    saved, usable, output
):
    current = saved(modelling.predict_holdout, *KEY)
    model_files = sorted(output.glob("model/**/*"))
    result = saved(challenge.challenge_price_model, *KEY)
    train_targets = usable[usable.split == "train"].target

    assert sorted(output.glob("model/**/*")) == model_files
    assert result.rename(columns={"current_pred": "y_pred"})[current.columns].equals(
        current
    )
    assert set(result.train_rows) == {len(train_targets)}
    assert result.challenger_pred.between(
        train_targets.min(), train_targets.max()
    ).all()
    assert_beats_seasonal_naive(result.eval("y_pred = challenger_pred"))

    error_reduction = result.eval(
        "abs(target - current_pred) - abs(target - challenger_pred)"
    )
    expected_gains = error_reduction.groupby(result.zone_id).mean()
    assert result.mae_gain.tolist() == pytest.approx(
        expected_gains[result.zone_id].tolist()
    )
    assert (result.replace_model == (result.mae_gain > 1)).all()
    recommendations = read_output_json(output / challenge.RECOMMENDATIONS)
    reported_gains = {
        row["zone_id"]: row["current_mae"] - row["challenger_mae"]
        for row in recommendations
    }
    assert reported_gains == pytest.approx(expected_gains.to_dict())


def test_boosting_beats_seasonal_naive(saved, usable):
    result = saved(modelling.boosted_early_stopping, "zone_id", "split")
    baseline_df = usable[usable.split != "train"].eval(
        "miss = abs(target - da_price_lag_168h)"
    )
    expected = baseline_df.groupby(["zone_id", "split"]).miss
    assert result.n_samples.tolist() == expected.size().tolist()
    assert result.lag_mae.tolist() == pytest.approx(expected.mean().tolist())
    assert (result.rounds_run == np.minimum(result.best_round + 50, 500)).all()
    holdout = result[result.split == "holdout"]
    assert holdout.mae @ holdout.n_samples < 0.8 * holdout.lag_mae @ holdout.n_samples


def test_model_comparison_ranks_eight_candidates(saved, usable, output):
    ranking = saved(modelling.compare_models, "model_rank").set_index("model")
    holdout = usable[usable.split == "holdout"]
    naive_errors = holdout.groupby("zone_id").target.diff(168).dropna()
    trained_models = ranking.drop("seasonal_naive")

    assert ranking.model_rank.tolist() == list(range(1, 9))
    assert ranking.hold_mae.is_monotonic_increasing
    assert ranking.loc[
        "seasonal_naive", ["hold_mae", "hold_rmse"]
    ].tolist() == approx_mae_rmse(naive_errors)
    assert set(trained_models.hold_samples) == {len(holdout)}
    assert (trained_models.hold_mae < 0.8 * naive_errors.abs().mean()).all()

    csv_rows = csv.DictReader(
        read_output_text(output / "experiments/comparison").splitlines()
    )
    [summary] = read_output_json(output / "experiments/comparison_summary")
    [split_sizes] = read_output_json(output / "reports/experiment_split_sizes")
    assert [row["model"] for row in csv_rows] == ranking.index.tolist()
    assert [entry["model"] for entry in summary["candidates"]] == ranking.index.tolist()
    assert (summary["selected_model"], len(summary["top_3"])) == (ranking.index[0], 3)
    assert split_sizes["holdout_rows"] == len(holdout)
