"""Minimum covariance determinant estimates for many strata at once, in built-in functions only.

The estimate is the mean and covariance of the share of points whose covariance has the smallest
determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999) from two fixed
starts, with a ridge that keeps constant coordinates from making it singular (Boudt et al., 2020).

A step is one pass over the points. Each task sums moments per narrow band of distance, and the
nearest points are then picked by bands, so no stratum is ever sorted or gathered in one place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.scale.joins import broadcast_if_small, join_group_aggregates
from hirelake.session import checkpoint, checkpoint_with_count, checkpoint_with_metrics

# Distances within about 3% share a band. The band on the edge of the support counts in part.
_BANDS_PER_LOG_UNIT = 32
_REWEIGHTING_QUANTILE = 0.975
_NORMAL_IQR = 1.349


def chi_square_cdf(value: float, degrees: int) -> float:
    """The chi-square distribution function, by the series of the incomplete gamma function."""
    shape, half = degrees / 2, value / 2
    return sum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in range(int(value) + 100)
    )


def chi_square_quantile(share: float, degrees: int) -> float:
    """The squared distance within which ``share`` of normally distributed points lie."""
    low, high = 0.0, 200.0 + 10 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


class RobustFit:
    """Fits and applies one estimate per ``stratum`` to rows with a ``point``, an array of doubles.

    ``floors`` gives each coordinate a standard deviation that is always allowed for. ``support``
    is the share of points that an estimate rests on; the rest may be arbitrary outliers. Steps end
    when no log determinant falls ``tolerance`` below its lowest so far. The floors bound it from
    below, so that always happens.
    """

    def __init__(
        self, floors: Sequence[float], support: float = 0.6, tolerance: float = 0.02
    ):
        if not 0.5 <= support < 1 or min(*floors, tolerance) <= 0:
            raise ValueError(
                "support must be from 0.5 to under 1, and the others positive"
            )
        self.floors = floors
        self.support = support
        self.tolerance = tolerance
        self._axes = range(len(floors))
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        self._moments = {
            "n": "1d",
            **{f"sum_{i}": f"point[{i}]" for i in self._axes},
            **{f"sum_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in self._pairs},
        }

    def fit(self, points: DataFrame) -> DataFrame:
        """Return ``(stratum, n, center, scatter, precision, log_det)``, resting on ``n`` points.

        Matrices are flat, row by row; ``scatter`` is the covariance before the floors are added.
        ``points`` is read once per step, so pass a checkpoint.
        """
        estimates, count = checkpoint_with_count(self._starts(points))
        falling = count
        while falling:
            estimates, falling = checkpoint_with_metrics(
                self._concentrate(self.with_distance(points, estimates, count)),
                F.count_if(F.col("before") - F.col("log_det") > self.tolerance),
            )

        tightest = F.min(F.struct("log_det", "center", "precision")).alias("tightest")
        best = (
            estimates.groupBy("stratum").agg(tightest).select("stratum", "tightest.*")
        )
        reach = chi_square_quantile(_REWEIGHTING_QUANTILE, len(self.floors))
        inliers = self.with_distance(points, best, count).filter(
            F.col("squared_distance") <= reach
        )
        return checkpoint(
            self._estimates(self._sums(inliers, "stratum"), _REWEIGHTING_QUANTILE)
        )

    def blended(
        self, pairs: DataFrame, own_weight: Column, extra_floors: Column
    ) -> DataFrame:
        """Shrink each stratum's ``own`` estimate towards a ``wider`` one; both are structs.

        The floors' variances are added ``extra_floors`` more times.
        """

        def mixed(part: str) -> str:
            return f"weight * own.{part} + (1 - weight) * wider.{part}"

        size = len(self.floors)
        return self._inverted(
            pairs.withColumns({"weight": own_weight, "extra": extra_floors}),
            ["stratum"],
            [mixed(f"center[{i}]") for i in self._axes],
            {
                (
                    i,
                    j,
                ): f"{mixed(f'scatter[{i * size + j}]')} + extra * {self._ridge(i, j)}"
                for i, j in self._pairs
            },
        )

    def with_distance(
        self, points: DataFrame, estimates: DataFrame, count: int
    ) -> DataFrame:
        """Attach ``count`` estimates and add ``squared_distance``, null without an estimate."""
        size = len(self.floors)
        distance = " + ".join(
            f"{1 if i == j else 2} * precision[{i * size + j}]"
            f" * (point[{i}] - center[{i}]) * (point[{j}] - center[{j}])"
            for i, j in self._pairs
        )
        # A row that holds a matrix weighs as much as one narrow row per coordinate.
        estimates = broadcast_if_small(estimates.drop("n", "scatter"), count * size)
        joined = join_group_aggregates(points, estimates, ["stratum"], "left")
        return joined.withColumn("squared_distance", F.abs(F.expr(distance)))

    def _starts(self, points: DataFrame) -> DataFrame:
        """The classical estimate, and the ball around the medians that outliers cannot move."""
        # Rounding bounds the distinct values that an exact percentile has to count.
        quartiles = points.groupBy("stratum").agg(
            *(
                F.expr(
                    f"percentile(rint(point[{i}] * 500) / 500, array(.25, .5, .75)) AS q{i}"
                )
                for i in self._axes
            )
        )
        spread = [f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2)" for i in self._axes]
        ball = self._inverted(
            quartiles,
            ["stratum"],
            [f"q{i}[1]" for i in self._axes],
            {(i, j): spread[i] if i == j else "0d" for i, j in self._pairs},
        )
        classical = self._estimates(self._sums(points, "stratum"), share=1)
        return (
            ball.withColumn("start", F.lit("ball"))
            .unionByName(classical.drop("n").withColumn("start", F.lit("classical")))
            .withColumns(dict.fromkeys(("log_det", "before"), F.lit(math.inf)))
        )

    def _concentrate(self, measured: DataFrame) -> DataFrame:
        """Estimate anew from the points nearest to each estimate, noting the best ``before``."""
        keys = ["stratum", "start", "before"]
        band = F.floor(F.log(F.col("squared_distance") + 1e-3) * _BANDS_PER_LOG_UNIT)
        banded = measured.withColumns(
            {"band": band, "before": F.least("before", "log_det")}
        )
        everything = Window.partitionBy(keys)
        wanted = F.ceil(F.sum("n").over(everything) * self.support)
        nearer = F.sum("n").over(everything.orderBy("band")) - F.col("n")
        sums = (
            self._sums(banded, *keys, "band")
            .withColumn("weight", F.least(F.lit(1.0), (wanted - nearer) / F.col("n")))
            .filter("weight > 0")
            .groupBy(keys)
            .agg(*(F.expr(f"sum({name} * weight) AS {name}") for name in self._moments))
        )
        return self._estimates(sums, self.support).drop("n", "scatter")

    def _sums(self, points: DataFrame, *keys: str) -> DataFrame:
        totals = (
            F.expr(f"sum({term}) AS {name}") for name, term in self._moments.items()
        )
        return points.groupBy(*keys).agg(*totals)

    def _estimates(self, sums: DataFrame, share: float) -> DataFrame:
        """Turn the moments of the innermost ``share`` of points into an estimate for them all."""
        size = len(self.floors)
        widening = 1.0
        if share < 1:
            widening = share / chi_square_cdf(
                chi_square_quantile(share, size), size + 2
            )
        return self._inverted(
            sums,
            [name for name in sums.columns if not name.startswith("sum_")],
            [f"sum_{i} / n" for i in self._axes],
            {
                (i, j): f"{widening}d * (sum_{i}_{j} - sum_{i} * sum_{j} / n) / n"
                for i, j in self._pairs
            },
        )

    def _ridge(self, i: int, j: int) -> str:
        return f"{self.floors[i] ** 2 * (i == j)}d"

    def _inverted(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        center: Sequence[str],
        covariance: dict[tuple[int, int], str],
    ) -> DataFrame:
        """Add the ridge and invert by Gauss-Jordan steps, whose pivots give the determinant."""
        size = len(self.floors)
        scatter = {
            (i, j): covariance[min(i, j), max(i, j)]
            for i in self._axes
            for j in self._axes
        }
        cells = ", ".join(
            f"{cell} + {self._ridge(*place)}" for place, cell in scatter.items()
        )
        row = f"(at div {size})"
        column = f"(at % {size})"
        pivot = f"m.cells[k * {size + 1}]"
        inverse = f"""
            aggregate(
                sequence(0, {size - 1}),
                named_struct('cells', array({cells}), 'log_det', 0d),
                (m, k) -> named_struct(
                    'cells', transform(m.cells, (cell, at) -> CASE
                        WHEN {row} = k AND {column} = k THEN 1 / {pivot}
                        WHEN {row} = k THEN cell / {pivot}
                        WHEN {column} = k THEN -cell / {pivot}
                        ELSE cell - m.cells[at - {column} + k]
                            * m.cells[k * {size} + {column}] / {pivot}
                    END),
                    'log_det', m.log_det + ln({pivot})))
        """
        return rows.selectExpr(
            *keys,
            f"array({', '.join(center)}) AS center",
            f"array({', '.join(scatter.values())}) AS scatter",
            f"{inverse} AS inverse",
        ).selectExpr(
            *keys, "center", "scatter", "inverse.cells AS precision", "inverse.log_det"
        )
