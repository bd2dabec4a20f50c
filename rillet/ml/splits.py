"""Training/test splits as a column, so both sets come from one pass over the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"


def random_split(df: DataFrame, train_weight: float = 0.8, test_weight: float = 0.2,
                 seed: int = 16) -> DataFrame:
    """Add ``split`` ('train' or 'test'), drawn at random with the given weights.

    Like ``DataFrame.randomSplit`` the draw depends on the seed and on how rows are
    partitioned, and it is repeatable when the input is re-read the same way. The two
    sets are disjoint and together hold every row; stage the result before using the
    sets separately so both are cut from the same draw.
    """
    share = train_weight / (train_weight + test_weight)
    return df.withColumn(
        "split", F.when(F.rand(seed) < share, F.lit(TRAIN)).otherwise(F.lit(TEST))
    )


def hash_split_flag(key: Column | str, seed: int = 16, train_share: float = 0.8) -> Column:
    """'train' when md5('<seed>:<key>') starts with eight hex digits below share * 2^32.

    The split depends on the key alone, so it does not change with partitioning or
    row order, and rows with equal keys land in the same set.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    leading = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.when(leading < F.lit(train_share * 2**32), F.lit(TRAIN)).otherwise(F.lit(TEST))


def hash_split(df: DataFrame, key: str, seed: int = 16, train_share: float = 0.8) -> DataFrame:
    """Add ``split`` by :func:`hash_split_flag` on column ``key``."""
    return df.withColumn("split", hash_split_flag(key, seed, train_share))
