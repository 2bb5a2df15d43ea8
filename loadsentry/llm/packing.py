"""Pack tokenised documents into as few fixed-length training sequences as possible.

Linear grouping on the histogram of lengths: the large pieces are put in groups
of equal cardinality and rounded up to the longest of their group; that leaves
few sizes, for which good configurations (sets of sizes that fill a sequence)
are found and repeated. Actual pieces then take the places of their group. The
sequences that this leaves with most room are emptied again, and their pieces and
the small ones go where they fit best.

The plan depends only on how many pieces have each length, at most ``capacity``
numbers, so the driver's work and memory stay the same for any corpus. The
pieces themselves are numbered within their length by Spark and look up their
place in the plan.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadsentry.llm.bpe import TextEncoder

PIECE = "piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, model: str, capacity: int = 1024, end_id: int = 2,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut those longer than ``capacity``.

    All pieces but a document's first are ``capacity`` long. Null text is
    empty, so such a document is the end token alone. One row per piece:
    ``key``, ``piece``, ``start``, ``length`` and the CRC-32 of its ids as
    little-endian unsigned 32-bit numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    end = np.uint32(end_id)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(shared.value)
        for batch in batches:
            rows = []
            for k, t in zip(batch["_key"], batch["_text"], strict=True):
                ids = np.append(encoder.encode(t), end).astype("<u4")
                n = len(ids)
                start, stop, piece = 0, (n - 1) % capacity + 1, 0
                while start < n:
                    rows.append((k, piece, start, stop - start, zlib.crc32(ids[start:stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pd.DataFrame(rows, columns=["_key", "piece", "start", "length", "ids_crc32"])

    # Keys travel as text, so that null and wide integer keys arrive unchanged.
    kind = docs.schema[key].dataType
    cast = docs.select(F.col(key).cast("string").alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    return cast.mapInPandas(cut, f"_key string, {PIECE}").withColumn("_key", F.col("_key").cast(kind)).withColumnRenamed(
        "_key", key)


def fill(sizes: list[tuple[int, int]], room: int) -> list[int]:
    """Indices of ``sizes`` (size, how many are left), largest first, whose sum comes closest to ``room``."""
    reach, steps = 1, []
    for i, (size, left) in enumerate(sizes):
        for _ in range(min(left, room // size)):
            steps.append((i, size, reach))
            reach |= (reach << size) & ((2 << room) - 1)
    total, chosen = reach.bit_length() - 1, []
    for i, size, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(i)
            total -= size
    return chosen


def configurations(groups: list[tuple[int, int]], capacity: int) -> list[tuple[int, list[int]]]:
    """(times, group indices): place every piece of the rounded ``groups`` (size, count)."""
    left, plan = [count for _, count in groups], []
    for first, (size, _) in enumerate(groups):
        while left[first]:
            left[first] -= 1
            rest = [i for i in range(first, len(groups)) if left[i]]
            used = [first] + [rest[j] for j in fill([(groups[i][0], left[i]) for i in rest], capacity - size)]
            left[first] += 1
            times = min(left[i] // used.count(i) for i in set(used))
            for i in used:
                left[i] -= times
            plan.append((times, used))
    return plan


def best_fit(lengths: dict[int, int], open_runs: dict[int, list], capacity: int) -> None:
    """Put pieces, the longest first, where they leave the least room; ``open_runs`` lists runs of equal sequences by free room."""
    for n in sorted(lengths, reverse=True):
        count = lengths[n]
        while count:
            free = min((f for f, runs in open_runs.items() if runs and f >= n), default=None)
            times, held = open_runs[free].pop() if free is not None else (-(-count // (capacity // n)), ())
            free = capacity if free is None else free
            take = min(times, count)
            if times > take and held:
                open_runs[free].append((times - take, held))
            open_runs[free - n].append((take, (*held, n)))
            count -= take


def completed(open_runs: dict[int, list], small: dict[int, int], capacity: int) -> dict[int, list]:
    """Place the ``small`` pieces, and once more those of the least filled sequences, by best fit.

    Rounding lengths up leaves some room in many sequences. How many of them are
    best emptied is tried out: all with at least so much room, or none.
    """
    best, fewest, free = open_runs, None, 1
    while free <= 2 * capacity:
        kept = defaultdict(list, {f: list(runs) for f, runs in open_runs.items() if f < free})
        waiting = defaultdict(int, small)
        for f, runs in open_runs.items():
            for times, held in runs if f >= free else ():
                for n in held:
                    waiting[n] += times
        best_fit(waiting, kept, capacity)
        sequences = sum(times for runs in kept.values() for times, _ in runs)
        if fewest is None or sequences <= fewest:
            best, fewest = kept, sequences
        free *= 2
    return best


def plan_places(lengths: dict[int, int], capacity: int = 1024, n_groups: int = 200) -> list[tuple[int, ...]]:
    """Where pieces go, given how many have each length.

    Returns (length, first_rank, count, first_sequence, offset): of the pieces
    of this length, number ``first_rank + i`` goes to sequence
    ``first_sequence + i`` at ``offset``.
    """
    small = capacity // 8
    large = sorted(((n, c) for n, c in lengths.items() if n > small), reverse=True)
    share = max(1, -(-sum(c for _, c in large) // n_groups))
    groups: list[deque] = []
    room = 0
    for n, count in large:
        while count:
            if not room:
                groups.append(deque())
                room = share
            take = min(room, count)
            groups[-1].append((n, take))
            room, count = room - take, count - take
    open_runs: dict[int, list] = defaultdict(list)  # free room: (sequences, their lengths)
    for times, used in configurations([(g[0][0], sum(c for _, c in g)) for g in groups], capacity):
        while times:
            # The next actual pieces of each group, as long as all stay the same.
            run = min(times, *(groups[i][0][1] // used.count(i) or 1 for i in set(used)))
            actual = []
            for i in used:
                need = run
                n, count = groups[i].popleft()
                if count < need:  # two places of one group, of which the first took all but a few
                    groups[i].appendleft((n, count))
                    run = need = 1
                    n, count = groups[i].popleft()
                if count > need:
                    groups[i].appendleft((n, count - need))
                actual.append(n)
            open_runs[capacity - sum(actual)].append((run, tuple(actual)))
            times -= run
    open_runs = completed(open_runs, {n: c for n, c in lengths.items() if n <= small}, capacity)
    places, ranks, sequence = [], defaultdict(int), 0
    for runs in open_runs.values():
        for times, held in runs:
            offset = 0
            for n in held:
                places.append((n, ranks[n], times, sequence, offset))
                ranks[n] += times
                offset += n
            sequence += times
    return places


def numbered(pieces: DataFrame, keys: list[str], rows_per_bucket: int = 100_000) -> DataFrame:
    """Number the pieces of each length from 0 (``_rank``); a length of any share of the rows is spread over buckets."""
    buckets = pieces.count() // rows_per_bucket + 16
    split = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = split.groupBy("length", "_bucket").count().select(
        F.col("length").alias("_l"), F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("count").over(before.partitionBy("length")), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_bucket").orderBy(*keys)
    split = split.withColumn("_rank", F.row_number().over(within) - 1)
    joined = split.join(offsets, (F.col("length") == F.col("_l")) & (F.col("_bucket") == F.col("_b")))
    return joined.withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_l", "_b", "_before", "_bucket")


def pack(pieces: DataFrame, capacity: int = 1024, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of :func:`token_pieces`.

    Sequences are filled from offset 0 without gaps. ``pieces`` is read three
    times and should be written first. Repeated rows are packed one by one; an
    empty table gives an empty result.
    """
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.createDataFrame(
        plan_places(lengths, capacity), "_n bigint, _first bigint, _count bigint, _sequence bigint, offset bigint")
    # At most a few places for each length up to the capacity, whatever the corpus holds.
    at = F.col("_rank") - F.col("_first")
    ranked = numbered(pieces, [key, "piece"])
    found = ranked.join(F.broadcast(places), (F.col("length") == F.col("_n")) & (at >= 0) & (at < F.col("_count")))
    return found.select(*pieces.columns, (F.col("_sequence") + at).alias("sequence_id"), "offset")
