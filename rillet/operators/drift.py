"""How far the distribution of a value has moved between two groups of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.ranking import running_totals


def distribution_distances(
    values: DataFrame, measure: str, period: str, value: str, base: str, others: list[str]
) -> DataFrame:
    """Per measure and period: the largest gap between its and the base's cumulative shares.

    This is the Kolmogorov-Smirnov distance: 0 for equal distributions, 1 for values that do
    not overlap, null if either period has none. Null and NaN values are left out. Returns
    ``measure, period, n_base, n_period, distance``, for measures with a row in ``values``.
    """

    def counted(p: str) -> Column:
        return F.count_if((F.col(period) == p) & F.col(value).isNotNull() & ~F.isnan(value))

    periods = [base, *others]
    names = [f"n_{k}" for k in range(len(periods))]
    # Rows without a value stay as a group of count 0, so that every measure is reported.
    per_value = values.groupBy(measure, F.col(value).cast("double").alias("_value")).agg(
        *[counted(p).alias(n) for p, n in zip(periods, names)]
    )
    so_far = running_totals(per_value, measure, [F.asc("_value")], names)
    sizes = per_value.groupBy(measure).agg(*[F.sum(n).alias(f"all_{n}") for n in names])
    shares = so_far.join(F.broadcast(sizes), measure)

    def share(name: str) -> Column:
        return F.when(F.col(f"all_{name}") > 0, F.col(f"{name}_so_far") / F.col(f"all_{name}"))

    gaps = shares.groupBy(measure).agg(
        *[F.max(F.abs(share(n) - share(names[0]))).alias(f"gap_{n}") for n in names[1:]],
        *[F.first(f"all_{n}").alias(f"all_{n}") for n in names],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(p).alias(period), F.col(f"all_{names[0]}").alias("n_base"),
                F.col(f"all_{n}").alias("n_period"), F.col(f"gap_{n}").alias("distance"),
            )
            for p, n in zip(others, names[1:])
        ]
    )
    return gaps.select(measure, F.inline(rows))
