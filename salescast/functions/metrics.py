"""Forecast error metrics as aggregate expressions, computed in one pass per group.

With actual ``y``, prediction ``p`` and ``e = y - p``:

* rmse: square root of the mean of e squared (one root);
* mae: mean of |e|;
* r2: 1 - mean(e^2) / population variance of y, NULL when that variance is 0;
* mape: 100 * mean |e / y| over pairs with |y| > 0.01;
* smape: 100 * mean 2|e| / (|y| + |p|) over pairs with |y| + |p| > 0 (a 0-200 scale).

A metric with no qualifying pair is NULL. Callers pass only used pairs: both values present and
not NaN (see ``present``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAPE_MIN_ACTUAL = 0.01


def present(c: Column) -> Column:
    """True when a double value is neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def missing_to_null(c: Column) -> Column:
    """NaN turned into NULL, so that one test covers both kinds of missing value."""
    return F.when(~F.isnan(c), c)


def error_metrics(y: Column, p: Column, with_r2: bool = True) -> list[Column]:
    """Aggregate columns ``rmse, mae, [r2,] mape, smape`` over the rows of a group."""
    e = y - p
    abs_sum = F.abs(y) + F.abs(p)
    cols = [
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
    ]
    if with_r2:
        var = F.var_pop(y)
        cols.append(F.when(var != 0, 1 - F.try_divide(F.avg(e * e), var)).alias("r2"))
    cols += [
        (100 * F.avg(F.when(F.abs(y) > MAPE_MIN_ACTUAL, F.abs(e) / F.abs(y)))).alias("mape"),
        (100 * F.avg(F.when(abs_sum > 0, 2 * F.abs(e) / abs_sum))).alias("smape"),
    ]
    return cols


def metric_sql(y: str, p: str, with_r2: bool = True) -> str:
    """The same metrics as SQL select items, for cross-check queries."""
    e = f"({y} - {p})"
    items = [f"sqrt(avg({e} * {e})) AS rmse", f"avg(abs({e})) AS mae"]
    if with_r2:
        items.append(
            f"CASE WHEN var_pop({y}) <> 0 THEN 1 - avg({e} * {e}) / var_pop({y}) END AS r2"
        )
    items += [
        f"100 * avg(CASE WHEN abs({y}) > 0.01 THEN abs({e}) / abs({y}) END) AS mape",
        f"100 * avg(CASE WHEN abs({y}) + abs({p}) > 0 "
        f"THEN 2 * abs({e}) / (abs({y}) + abs({p})) END) AS smape",
    ]
    return ",\n       ".join(items)
