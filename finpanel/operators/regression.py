"""Ordinary least squares for every group at once.

The fit needs only means and covariances.  Both merge across tasks, so a group
may be of any size; solving for the coefficients is then arithmetic on one row
per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Share of a variable's variance that the others must leave unexplained for its coefficient to be determined.
LEAST_OWN_VARIANCE = 1e-12


def moments(y: str, xs: list[str], over=None) -> dict[str, Column]:
    """Aggregates that `solved` needs: number, means and covariances of the rows where y and all xs are present.

    With `over`, a window, they are taken over its rows.
    """
    names = [*xs, y]
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in names])
    value = {c: F.when(whole, F.col(c)) for c in names}
    found = {"n_fit": F.count(value[y])}
    found |= {f"_mean{i}": F.avg(value[c]) for i, c in enumerate(names)}
    found |= {f"_cov{i}_{j}": F.covar_pop(value[a], value[b])
              for i, a in enumerate(names) for j, b in enumerate(names) if i <= j}
    return found if over is None else {n: c.over(over) for n, c in found.items()}


def solved(fitted: DataFrame, size: int) -> DataFrame:
    """`fitted`, with `moments` of `size` variables, gets `constant`, `b0` .. and `residual` (mean square).

    All are NULL unless the rows determine the coefficients uniquely.  Variables
    are eliminated one after the other; what is left of a variable's variance
    then tells whether the earlier ones explain it.
    """
    y = size

    def cell(step: int, i: int, j: int) -> str:
        return f"_cov{i}_{j}" if step == 0 else f"_left{step}_{i}_{j}"

    def pivot(k: int) -> Column:
        left = F.col(cell(k, k, k))
        return F.when(left > LEAST_OWN_VARIANCE * F.col(cell(0, k, k)), left)

    rows = fitted
    for k in range(size):
        rows = rows.withColumns({
            cell(k + 1, i, j): F.col(cell(k, i, j)) - F.try_divide(F.col(cell(k, k, i)) * F.col(cell(k, k, j)), pivot(k))
            for i in range(k + 1, y + 1) for j in range(i, y + 1)})
    for k in reversed(range(size)):
        rest = sum((F.col(cell(k, k, j)) * F.col(f"b{j}") for j in range(k + 1, size)), F.lit(0.0))
        rows = rows.withColumn(f"b{k}", F.try_divide(F.col(cell(k, k, y)) - rest, pivot(k)))
    explained = sum((F.col(f"b{i}") * F.col(f"_mean{i}") for i in range(size)), F.lit(0.0))
    rows = rows.withColumn("constant", F.col(f"_mean{y}") - explained)
    rows = rows.withColumn("residual", F.greatest(F.col(cell(size, y, y)), F.lit(0.0)))
    return rows.drop(*[c for c in rows.columns if c.startswith(("_mean", "_cov", "_left"))])
