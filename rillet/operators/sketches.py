"""Mergeable quantile sketches with salted two-level aggregation.

A per-key quantile over skewed keys would funnel every partial result for a hot key
into one final task. Here rows are first spread over ``salt_buckets`` buckets per
key, round robin within each input partition, and a KLL sketch is built per (key,
bucket), partially aggregated before its shuffle. The buckets' sketches are then
merged per key. A key holding a third of all rows is split into that many parallel
pieces, and the final merge per key combines only ``salt_buckets`` small sketches.
Values returned are items of the group; with the default ``k`` the rank error stays
far below 1% of the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KLL = {
    "double": (F.kll_sketch_agg_double, F.kll_merge_agg_double, F.kll_sketch_get_quantile_double),
    "bigint": (F.kll_sketch_agg_bigint, F.kll_merge_agg_bigint, F.kll_sketch_get_quantile_bigint),
}

DEFAULT_K = 1000
DEFAULT_SALT_BUCKETS = 16


def salted_quantiles(
    df: DataFrame,
    key: str,
    value: str,
    quantiles: dict[str, float],
    count_name: str = "n",
    kind: str = "double",
    k: int = DEFAULT_K,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Per ``key`` (null its own group): exact row count and approximate quantiles.

    ``df`` should hold only rows with a non-null ``value``. ``quantiles`` maps output
    column names to probabilities; ``kind`` is 'double' or 'bigint' (the value type).
    """
    build, merge, quantile = _KLL[kind]
    salted = df.select(
        key,
        F.col(value).cast(kind).alias("_v"),
        F.pmod(F.monotonically_increasing_id(), F.lit(salt_buckets)).alias("_salt"),
    )
    per_bucket = salted.groupBy(key, "_salt").agg(
        F.count(F.lit(1)).alias("_n"), build("_v", F.lit(k)).alias("_sketch")
    )
    per_key = per_bucket.groupBy(key).agg(
        F.sum("_n").alias(count_name), merge("_sketch", F.lit(k)).alias("_sketch")
    )
    return per_key.select(
        key,
        count_name,
        *[quantile("_sketch", F.lit(p)).alias(name) for name, p in quantiles.items()],
    )
