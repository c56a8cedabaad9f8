"""Check the single-pass linear fits against reference results computed directly from the rows."""

import numpy as np
import pytest

from tests.helpers import load_usable_rows
from wattcurve.models import linear
from wattcurve.models.linear import TERMS
from wattcurve.operators.features import MODEL_INPUTS
from wattcurve.plans import modelling


def standardise(rows, train) -> np.ndarray:
    stddev = train[MODEL_INPUTS].std(ddof=0)
    scaled = (rows[MODEL_INPUTS] - train[MODEL_INPUTS].mean()) / stddev.where(
        stddev >= 1e-9
    )
    return scaled.fillna(0.0).to_numpy(float)


def test_per_zone_ridge_solves_normal_equations(spark, data_dir):
    usable_rows = load_usable_rows(data_dir)
    fits = modelling.ridge_per_zone(spark, data_dir).toPandas()
    assert set(fits.zone_id) == set(usable_rows[usable_rows.split == "train"].zone_id)

    for zone_id, fit in fits.groupby("zone_id"):
        zone_rows = usable_rows[usable_rows.zone_id == zone_id]
        train = zone_rows[zone_rows.split == "train"]
        features = standardise(train, train)
        intercept = train.target.mean()
        regularised_gram = features.T @ features + 10 * np.eye(14)
        weights = np.linalg.solve(
            regularised_gram, features.T @ (train.target - intercept)
        )
        abs_errors = (
            zone_rows.target - standardise(zone_rows, train) @ weights - intercept
        ).abs()

        coefficients = fit.set_index("term").coefficient[TERMS].tolist()
        assert coefficients == pytest.approx([*weights, intercept], abs=1e-7)
        assert set(fit.train_rows) == {len(train)}
        for metric, split in (("val_mae", "validation"), ("hold_mae", "holdout")):
            expected = abs_errors[zone_rows.split == split].mean()
            assert fit[metric].tolist() == pytest.approx([expected] * 15, nan_ok=True)


def test_lasso_and_elastic_net_converge_to_optimum(spark, data_dir):
    train = load_usable_rows(data_dir).query("split == 'train'")
    features = standardise(train, train)
    fits = modelling.lasso_elastic_net_pooled(spark, data_dir).toPandas()

    for model, l1_ratio in (("lasso", 1.0), ("elastic_net", 0.5)):
        fit = fits[fits.model == model].set_index("term").loc[TERMS]
        weights = fit.coefficient.to_numpy()[:-1]
        intercept = fit.coefficient["intercept"]
        residuals = train.target.to_numpy() - features @ weights - intercept
        penalty = (
            l1_ratio * np.abs(weights).sum() + (1 - l1_ratio) / 2 * (weights**2).sum()
        )
        assert fit.objective.tolist() == pytest.approx(
            [(residuals**2).mean() / 2 + penalty] * 15
        )
        assert set(fit.train_rows) == {len(train)}

        # KKT conditions: at the optimum, the L1 penalty exactly offsets the gradient of the smooth
        # terms for nonzero weights, and bounds its magnitude for zero weights.
        neg_gradient = features.T @ residuals / len(train) - (1 - l1_ratio) * weights
        is_active = weights != 0
        assert neg_gradient[is_active] == pytest.approx(
            l1_ratio * np.sign(weights[is_active]), abs=1e-5
        )
        assert (np.abs(neg_gradient[~is_active]) <= l1_ratio + 1e-5).all()
        assert residuals.mean() == pytest.approx(0, abs=1e-8)


def test_fit_raises_when_not_converged(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(linear, "_MAX_SWEEPS", 2)
    with pytest.raises(ArithmeticError, match="converge"):
        modelling.lasso_elastic_net_pooled(spark, tiny_dir)
