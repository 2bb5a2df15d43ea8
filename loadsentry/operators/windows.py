"""Ordered computations per key that stay parallel when one key is huge.

A window ``PARTITION BY key ORDER BY t`` sends every row of a key to one
task. When one monitored table holds a third of all loads that task becomes
the whole job. The helpers here cut each key into ordered chunks (ranges of
the leading order column) and restore exactness at the chunk edges:

* :func:`trailing_frame` copies the last ``before`` rows of the preceding
  chunks into each chunk ("halo" rows), so a trailing frame of fixed size
  computed per (key, chunk) equals the one computed per key.
* :func:`running_totals` adds per-chunk offsets (prefix sums over a small
  per-chunk table) to within-chunk running sums.

Both shuffle the data once on (key, chunk); the extra tables have one row
(or ``before`` rows) per chunk.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsentry.operators.common import join_on_keys

CHUNK = "_chunk"
HALO = "_halo"


def value_chunk(c, width: int) -> Column:
    """Chunk number of a numeric order column: ranges of ``width``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.floor(col / F.lit(width)).cast("bigint")


def magnitude_chunk(c) -> Column:
    """Chunk number of any numeric order column: 512 ranges for each doubling of the value.

    Spreads fractions, counts and spikes alike, without knowing their range.
    NaN sorts last, as Spark orders it.
    """
    col = (F.col(c) if isinstance(c, str) else c).cast("double")
    steps = lambda x: F.floor(F.log2(F.least(x, F.lit(sys.float_info.max))) * 512).cast("bigint") + 1_000_000
    return F.when(F.isnan(col), F.lit(1 << 40)).when(col > 0, steps(col)).when(col < 0, -steps(-col)).otherwise(0)


def time_chunk(c, seconds: int = 86_400) -> Column:
    """Chunk number of a timestamp order column: ``seconds``-long periods."""
    col = F.col(c) if isinstance(c, str) else c
    return F.floor(F.unix_micros(col) / F.lit(seconds * 1_000_000)).cast("bigint")


def chunk_seconds(df: DataFrame, time: str, rows: int = 1_000_000) -> int:
    """How long a period holds about ``rows`` rows of ``df`` if they are spread evenly: a second at least, a day at most."""
    micros = F.unix_micros(time)
    found = df.agg(F.count(F.lit(1)).alias("n"), (F.max(micros) - F.min(micros)).alias("span")).first()
    return max(1, min(86_400, int((found["span"] or 0) / 1e6 * rows / max(found["n"], 1)) or 86_400))


def trailing_frame(df: DataFrame, keys: list[str], order: list[str], before: int,
                   carry: list[str], chunk: Column):
    """Rows of ``df`` plus halo rows, and the window to use over them.

    ``chunk`` must not decrease along ``order`` within a key. Returns
    ``(frame, window)``: ``frame`` holds every input row with ``_halo`` false
    and, per chunk, copies of the up-to-``before`` rows (columns ``keys``,
    ``order`` and ``carry`` only) that precede the chunk within its key, with
    ``_halo`` true. Any frame ``rowsBetween(-k, 0)`` with ``k <= before`` over
    ``window`` is exact for the non-halo rows; filter ``~_halo`` afterwards.
    """
    base = df.withColumn(CHUNK, chunk).withColumn(HALO, F.lit(False))
    fields = list(dict.fromkeys(order + carry))
    newest_first = Window.partitionBy(*keys, CHUNK).orderBy(*[F.col(c).desc() for c in order])
    tails = (base.select(*keys, CHUNK, *fields)
             .withColumn("_rn", F.row_number().over(newest_first))
             .where(F.col("_rn") <= before).drop("_rn"))
    along_key = Window.partitionBy(*keys).orderBy(CHUNK, *order)
    context = (tails
               .withColumn("_ctx", F.collect_list(F.struct(*fields)).over(along_key.rowsBetween(-before, -1)))
               .withColumn("_prev_chunk", F.lag(CHUNK).over(along_key))
               .where(F.col("_prev_chunk").isNull() | (F.col("_prev_chunk") != F.col(CHUNK))))
    halo = (context.select(*keys, CHUNK, F.explode("_ctx").alias("_h"))
            .select(*keys, CHUNK, *[F.col(f"_h.{c}").alias(c) for c in fields])
            .withColumn(HALO, F.lit(True)))
    frame = base.unionByName(halo, allowMissingColumns=True)
    window = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    return frame, window


def running_totals(df: DataFrame, keys: list[str], order: list[str], values: dict,
                   chunk: Column, inclusive: bool = False) -> DataFrame:
    """Add running sums of ``values`` (name -> numeric column) along ``order`` per key.

    Sums cover the rows before each row (and the row itself when
    ``inclusive``). Exact, with each key split into chunks; ``chunk`` must not
    decrease along ``order``.
    """
    base = df.withColumn(CHUNK, chunk)
    for name, expr in values.items():
        base = base.withColumn(f"_v_{name}", expr)
    totals = base.groupBy(*keys, CHUNK).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, CHUNK, *[
        F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in values])
    end = 0 if inclusive else -1
    within = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    for name in values:
        base = base.withColumn(f"_w_{name}", F.coalesce(F.sum(f"_v_{name}").over(within), F.lit(0)))
    joined = join_on_keys(base, offsets, keys + [CHUNK])
    for name in values:
        joined = joined.withColumn(name, F.col(f"_w_{name}") + F.col(f"_o_{name}"))
    drop = [CHUNK] + [f"_{p}_{n}" for n in values for p in ("v", "w", "o")]
    return joined.drop(*drop)
