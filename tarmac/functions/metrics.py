"""Regression error metrics as aggregate Column expressions.

Each metric is an ordinary aggregate, so several of them over any grouping
run in one pass with partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.clock import ColumnLike, _col


def clamp_prediction(prediction: ColumnLike, floor: float = 0.0) -> Column:
    """Raise predictions below ``floor`` to ``floor``; null stays null."""
    p = _col(prediction)
    return F.when(p < floor, F.lit(float(floor))).otherwise(p).cast("double")


def absolute_error(label: ColumnLike, prediction: ColumnLike) -> Column:
    return F.abs(_col(prediction) - _col(label))


def rmse(label: ColumnLike, prediction: ColumnLike) -> Column:
    """Root mean squared error."""
    e = _col(prediction) - _col(label)
    return F.sqrt(F.avg(e * e))


def r2(label: ColumnLike, prediction: ColumnLike) -> Column:
    """One minus mean squared error over the label's population variance (null if 0)."""
    e = _col(prediction) - _col(label)
    var = F.var_pop(_col(label))
    return F.when(var != 0, 1 - F.avg(e * e) / var)


def mae(label: ColumnLike, prediction: ColumnLike) -> Column:
    """Mean absolute error."""
    return F.avg(absolute_error(label, prediction))


def mape(label: ColumnLike, prediction: ColumnLike, signed: bool = False) -> Column:
    """100 times the mean of ``|error| / |label|`` over rows whose label is not 0.

    ``signed=True`` divides by the signed label instead.  Null when no row
    has a non-zero label.
    """
    y = _col(label)
    denom = y if signed else F.abs(y)
    return 100 * F.avg(F.when(y != 0, absolute_error(label, prediction) / denom))


def regression_metrics(label: ColumnLike, prediction: ColumnLike) -> list[Column]:
    """``rmse, r2, mae, mape`` aggregates, aliased."""
    return [rmse(label, prediction).alias("rmse"), r2(label, prediction).alias("r2"),
            mae(label, prediction).alias("mae"), mape(label, prediction).alias("mape")]
