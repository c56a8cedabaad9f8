"""Run settings. Per-zone configuration (time zone, date range, splits) is in the zone table."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, is_dataclass, replace
from datetime import date
from pathlib import Path


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a randomised tree ensemble."""

    trees: int = 200
    max_depth: int = 8
    min_leaf_rows: int = 20
    seed: int = 42


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for a boosted tree model. ``patience=None`` disables early stopping."""

    max_trees: int = 500
    max_depth: int = 6
    min_leaf_rows: int = 20
    learning_rate: float = 0.05
    row_share: float = 0.8
    input_share: float = 0.8
    patience: int | None = 50
    seed: int = 42


@dataclass(frozen=True)
class SignalSettings:
    """Trading signal thresholds: maximum fair value uncertainty and minimum edge."""

    max_band_width_eur_mwh: float = 30.0
    edge_rmse_factor: float = 0.5
    default_rmse: float = 10.0


@dataclass(frozen=True)
class FeedSettings:
    """Market data source settings. ``connections`` limits concurrent requests."""

    endpoint: str | None = None
    attempts: int = 3
    first_wait_s: float = 1.0
    timeout_s: float = 60.0
    connections: int = 8


@dataclass(frozen=True)
class CommentarySettings:
    """Text generation service settings. ``connections`` limits concurrent requests."""

    endpoint: str | None = None
    model: str = "default"
    temperature: float = 0.0
    max_tokens: int = 200
    timeout_s: float = 60.0
    connections: int = 8


@dataclass(frozen=True)
class StreamSettings:
    """Streaming settings. Without ``poll_interval``, jobs stop after processing available data.

    In jobs that emit final hourly values, each window accepts late data for ``lateness_hours``
    after it ends. ``state_partitions`` is the state partition count for open windows; it is fixed
    on the first run and defaults to one per core. A point whose delivery hour is more than
    ``max_lead_hours`` after its pull hour is quarantined and does not advance the watermark.
    """

    files_per_batch: int | None = None
    poll_interval: str | None = None
    lateness_hours: int = 2
    max_lead_hours: int | None = None
    state_partitions: int | None = None


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a run.

    ``run_date`` appears in report headers and defaults to today. ``forecast_date`` is the delivery
    day shown in the curve view and defaults to each zone's first holdout day. The model experiment
    fits ``candidates_at_once`` models concurrently; above 1, timings include resource contention.
    A challenger is recommended if it lowers the holdout MAE by more than ``min_mae_gain_eur_mwh``.
    """

    run_date: date | None = None
    forecast_date: date | None = None
    candidates_at_once: int = 1
    min_mae_gain_eur_mwh: float = 1.0
    forest: ForestSettings = ForestSettings()
    boosting: BoostingSettings = BoostingSettings()
    signal: SignalSettings = SignalSettings()
    feed: FeedSettings = FeedSettings()
    commentary: CommentarySettings = CommentarySettings()
    stream: StreamSettings = StreamSettings()

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Load a TOML file with one table per settings group. Unknown keys raise ``TypeError``."""
        overrides = {}
        for name, value in tomllib.loads(
            Path(path).read_text(encoding="utf-8")
        ).items():
            default = getattr(cls, name, None)
            overrides[name] = (
                replace(default, **value) if is_dataclass(default) else value
            )
        return cls(**overrides)
