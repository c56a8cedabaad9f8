"""Registry of all jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattcurve.plans import (
    archive,
    challenge,
    commentary,
    curve,
    evaluation,
    features,
    full_run,
    ingestion,
    migration,
    modelling,
    monthly,
    quality,
)
from wattcurve.streaming import closing, feed, monitoring, scoring, trading

_BATCH_MODULES = (
    *(
        full_run,
        ingestion,
        monthly,
        quality,
        features,
        modelling,
        challenge,
        evaluation,
    ),
    *(curve, commentary, archive, migration),
)
_STREAMING_MODULES = (feed, closing, monitoring, scoring, trading)


def _is_job(member: object) -> bool:
    is_function = inspect.isfunction(member)
    return is_function and list(inspect.signature(member).parameters)[:2] == [
        "spark",
        "data_dir",
    ]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _BATCH_MODULES + _STREAMING_MODULES
    for name, job in inspect.getmembers(module, _is_job)
}
