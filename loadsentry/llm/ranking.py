"""The best rows of each query, in a task and over all of them."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_rows(rows: pd.DataFrame, top: int) -> pd.DataFrame:
    """Of each ``query`` the ``top`` rows with the highest ``score``, equal ones by ``key``."""
    ordered = rows.sort_values(["query", "score", "key"], ascending=[True, False, True])
    return ordered.groupby("query", sort=False).head(top)


def ranked(rows: DataFrame, top: int) -> DataFrame:
    """The same over the rows of all tasks, with ``rank`` from 1."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
