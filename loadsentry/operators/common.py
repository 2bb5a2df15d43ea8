"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as an ordinary key value (null joins null).

    ``right`` is normally a per-key statistics table; adaptive execution
    broadcasts it when its measured size is under the broadcast threshold and
    falls back to a shuffle join (with skew splitting) otherwise.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


# Rows that one task sorts at once.
ROWS_PER_TASK = 1_000_000


def spread_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows with equal ``key`` together, in partitions whose number grows with the rows, not their size."""
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, df.count() // ROWS_PER_TASK + 1), key)


def safe_ratio(num, den) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(as_col(num).cast("double"), as_col(den).cast("double"))
