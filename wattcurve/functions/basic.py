"""General-purpose column expression helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def nan_to_null(column: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark includes NaN in aggregates and sorts it above all values."""
    return F.nanvl(column, F.lit(None).cast("double"))


def explode_literals(values: Iterable) -> Column:
    """Explode a list of literals into one row per value."""
    return F.explode(F.lit(list(values)))


def lookup_by_key(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up ``key`` in ``mapping``, returning null if there is no match."""
    key = as_column(key)
    return F.coalesce(*(F.when(key == name, value) for name, value in mapping.items()))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def round_columns(column_names: Iterable[str], decimals: int) -> list[Column]:
    """Round the named columns half to even, the rounding mode used for all written output."""
    return [F.bround(name, decimals).alias(name) for name in column_names]
