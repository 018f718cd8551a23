"""Minimum-covariance-determinant estimates for any number of cohorts at once, in SQL.

This is FAST-MCD (Rousseeuw and Van Driessen, 1999) from two deterministic starts. The identity
matrix is added to every covariance, as in the regularised form of Boudt and others (2020), so a
coordinate that is constant in a cohort keeps a spread of 1 instead of making the matrix singular.
"""

import math
from collections.abc import Iterable
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from meterbook.llm.lookup import Lookup, stored

_MAX_STEPS = 20
_LOG_DETERMINANT_TOLERANCE = 0.01
_BINS_PER_LOG_DISTANCE = 16
_REWEIGHTING_LEVEL = 0.975


def fit_cohorts(
    points: DataFrame, size: int, is_fitted: str, support: float = 0.5
) -> Lookup:
    """The robust centre and scatter of the ``point`` values of each ``cohort``, as its ``fit``.

    Each concentration step keeps the share ``support`` of a cohort that is nearest to the current
    estimate. It is one aggregation over all points: they are summed in narrow rings of distance,
    and only the few rings of a cohort are ever sorted. The ring on the border counts in part, which
    also settles ties. The start that ends with the smaller determinant is then reweighted.

    Args:
        points: The columns ``cohort`` and ``point``, which ``as_point`` makes of ``size`` numbers.
        is_fitted: An SQL condition on ``cohort`` and ``n``, its number of points.
    """
    points = stored(points)
    fits = _build_fit_lookup(_initial_estimates(points, size, is_fitted), size)
    for _ in range(_MAX_STEPS):
        fits = _build_fit_lookup(
            _run_concentration_step(
                fits.join(points, spread_by="point"), size, support
            ),
            size,
        )
        if fits.table.filter(
            f"abs(before - fit.log_det) > {_LOG_DETERMINANT_TOLERANCE}"
        ).isEmpty():
            break
    best = fits.table.groupBy("cohort").agg(
        expr("min_by(fit, (fit.log_det, start)) AS fit")
    )
    cutoff = chi_square_quantile(_REWEIGHTING_LEVEL, size)
    fitted = _build_fit_lookup(best, size).join(points, spread_by="point")
    sums = (
        fitted.filter(f"{squared_distance(size)} <= {cutoff}")
        .groupBy("cohort")
        .agg(*_moment_sums(size))
    )
    reweighted = _fit_sql(size, _consistency_factor(_REWEIGHTING_LEVEL, size))
    return _build_fit_lookup(sums.selectExpr("cohort", f"{reweighted} AS fit"), size)


def as_point(numbers: Iterable[str]) -> str:
    """SQL for a vector. It is a struct, since every look into an array generates a bounds check."""
    return (
        f"struct({', '.join(f'{number} AS x{i}' for i, number in enumerate(numbers))})"
    )


def squared_distance(size: int) -> str:
    """SQL for the squared Mahalanobis distance of ``point`` under ``fit``."""
    offsets = [f"(point.x{i} - fit.centre.x{i})" for i in range(size)]
    return " + ".join(
        f"{2 - (i == j)} * fit.inverse.x{i * size + j} * {offsets[i]} * {offsets[j]}"
        for i, j in combinations_with_replacement(range(size), 2)
    )


def chi_square_quantile(level: float, degrees: int) -> float:
    """The squared distance within which the share ``level`` of a normal distribution lies."""
    low, high = 0.0, 100.0 + 10 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, degrees) < level
            else (low, middle)
        )
    return high


def _chi_square_cdf(distance: float, degrees: int) -> float:
    half, shape = distance / 2, degrees / 2
    logs = (
        (shape + k) * math.log(half) - half - math.lgamma(shape + k + 1)
        for k in range(500)
    )
    return sum(map(math.exp, logs))


def _consistency_factor(share: float, size: int) -> float:
    """How much smaller the covariance of the innermost ``share`` of normal data is than it all."""
    return share / _chi_square_cdf(chi_square_quantile(share, size), size + 2)


def _build_fit_lookup(fits: DataFrame, size: int) -> Lookup:
    return Lookup(
        fits,
        "cohort",
        f"{200 + 8 * size * (size + 1)} + length(CAST(cohort AS string))",
    )


def _initial_estimates(points: DataFrame, size: int, is_fitted: str) -> DataFrame:
    """The classical estimate, and a unit ball around the coordinates' medians."""
    medians = as_point(f"percentile_approx(point.x{i}, 0.5, 200)" for i in range(size))
    identity = as_point(f"{int(i == j)}D" for i in range(size) for j in range(size))
    ball = f"struct(medians AS centre, {identity} AS inverse, 0D AS log_det)"
    return (
        points.groupBy("cohort")
        .agg(*_moment_sums(size), expr(f"{medians} AS medians"))
        .filter(is_fitted)
        .selectExpr(
            "cohort", f"posexplode(array({_fit_sql(size, 1)}, {ball})) AS (start, fit)"
        )
    )


def _run_concentration_step(
    fitted_points: DataFrame, size: int, support: float
) -> DataFrame:
    ring = f"floor({_BINS_PER_LOG_DISTANCE} * ln(1e-6 + abs({squared_distance(size)}))) AS ring"
    rings = (
        fitted_points.selectExpr(
            "cohort", "start", "fit.log_det AS before", ring, "point"
        )
        .groupBy("cohort", "start", "before", "ring")
        .agg(*_moment_sums(size))
    )
    total = "sum(n) OVER (PARTITION BY cohort, start)"
    inner = "sum(n) OVER (PARTITION BY cohort, start ORDER BY ring) - n"
    subset = f"{support}D * {total} + {(1 - support) * (size + 1)}D"
    return (
        rings.selectExpr(
            "*", f"greatest(0, least(1, ({subset} - ({inner})) / n)) AS share"
        )
        .groupBy("cohort", "start", "before")
        .agg(*(expr(f"sum(share * {name}) AS {name}") for name in _moment_terms(size)))
        .withColumn("fit", expr(_fit_sql(size, _consistency_factor(support, size))))
        .select("cohort", "start", "before", "fit")
    )


def _moment_terms(size: int) -> dict[str, str]:
    pairs = combinations_with_replacement(range(size), 2)
    firsts = {f"s{i}": f"point.x{i}" for i in range(size)}
    return {
        "n": "1D",
        **firsts,
        **{f"s{i}_{j}": f"point.x{i} * point.x{j}" for i, j in pairs},
    }


def _moment_sums(size: int) -> list[Column]:
    return [
        expr(f"sum({term}) AS {name}") for name, term in _moment_terms(size).items()
    ]


def _fit_sql(size: int, factor: float) -> str:
    """SQL from summed moments to the centre, the inverse scatter and its log-determinant.

    Sweeping a symmetric matrix on every diagonal entry leaves minus its inverse, and the product
    of those pivots is its determinant.
    """
    centre = as_point(f"s{i} / n" for i in range(size))
    scatter = ", ".join(
        f"{factor}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n + {int(i == j)}"
        for i in range(size)
        for j in range(size)
    )
    inverse = as_point(f"-m.cells[{i}]" for i in range(size * size))
    row = f"(i DIV {size})"
    column = f"(i % {size})"
    pivot = f"m.cells[k * {size + 1}]"
    return f"""aggregate(
        sequence(0, {size - 1}),
        CAST((array({scatter}), 0) AS struct<cells: array<double>, log_det: double>),
        (m, k) -> struct(
            transform(m.cells, (cell, i) -> CASE
                WHEN {row} = k AND {column} = k THEN -1 / cell
                WHEN {row} = k OR {column} = k THEN cell / {pivot}
                ELSE cell - m.cells[i - {column} + k] * m.cells[k * {size} + {column}] / {pivot}
            END) AS cells,
            m.log_det + ln({pivot}) AS log_det),
        m -> struct({centre} AS centre, {inverse} AS inverse, m.log_det AS log_det))"""
