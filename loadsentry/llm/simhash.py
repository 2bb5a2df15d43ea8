"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints that differ in at most ``max_bits`` bits are found by deletion
variants: the 64 bits are cut into ``max_bits // 2 + 1`` segments, so that at
least one segment of such a pair differs in one bit at most, and every segment
is indexed once for each of its bits, with that bit masked. The pair then
shares a masked segment. Fingerprints that share one are compared exactly.

Documents with equal fingerprints are one node from the start. Where many
fingerprints share a masked segment, only the links that connect them are
returned, never all pairs, and such groups are split over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsentry.llm.components import connected_components
from loadsentry.llm.text import bounded_broadcast

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Fingerprints that share a masked segment and are compared in one piece.
BLOCK = 4096


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the text's word shingles, repeats included; 0 if it has no words."""
    import xxhash

    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    k = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - k + 1].tolist(), (ends[k - 1:] - 1).tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """``key`` and ``_f``, the fingerprint as a signed 64-bit number, for every row."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch], np.uint64)
            yield pd.Series(found.view(np.int64))

    of = F.pandas_udf(run, "bigint")
    return docs.select(key, of(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("_f"))


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment."""
    n = max_bits // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def masked_segments(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``_f`` once for each of its bits: ``_bit`` and ``_rest``, the other bits of the bit's segment."""
    masks = [(first + i, ((1 << width) - 1 << first) & ~(1 << first + i))
             for first, width in segments(max_bits) for i in range(width)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    variants = F.array(*[F.struct(F.lit(bit).cast("tinyint").alias("bit"),
                                  F.col("_f").bitwiseAND(F.lit(signed(mask))).alias("rest")) for bit, mask in masks])
    return distinct.select("_f", F.explode(variants).alias("_v")).select(
        "_f", F.col("_v.bit").alias("_bit"), F.col("_v.rest").alias("_rest"))


def spanning_links(f: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what pairs of ``f`` at most ``max_bits`` apart connect; each value is reached once."""
    links, left = [], f
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                new = left[near]
                links += [(int(at), int(x)) for x in new]
                reached += list(new)
                left = left[~near]
    return links


def near_links(entries: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) between fingerprints that share ``_bit``, ``_rest`` and ``_cell``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come sorted, so that a group can only go on into the next batch.
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = rest.iloc[-1]
            open_group = ((rest["_rest"] == last["_rest"]) & (rest["_bit"] == last["_bit"])
                          & (rest["_cell"] == last["_cell"])).to_numpy()
            yield linked(rest[~open_group])
            rest = rest[open_group]
        if rest is not None:
            yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        f = rows["_f"].to_numpy(np.int64).view(np.uint64)
        if len(f) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        ids = [rows[c].to_numpy() for c in ("_rest", "_bit", "_cell")]
        new = np.flatnonzero(np.logical_or.reduce([x[1:] != x[:-1] for x in ids])) + 1
        starts = np.concatenate(([0], new))
        sizes = np.diff(np.append(starts, len(f)))
        pairs = starts[sizes == 2]
        close = pairs[np.bitwise_count(f[pairs] ^ f[pairs + 1]) <= max_bits]
        links = [np.stack([f[close], f[close + 1]], axis=1)]
        for at, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            if found := spanning_links(f[at:at + size], max_bits):
                links.append(np.array(found, np.uint64))
        both = np.concatenate(links).view(np.int64)
        return pd.DataFrame({"a": both[:, 0], "b": both[:, 1]})

    return entries.mapInPandas(run, "a bigint, b bigint")


def link_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links between the different fingerprints ``_f`` that connect all those at most ``max_bits`` apart."""
    entries = masked_segments(distinct, max_bits)
    large = entries.groupBy("_bit", "_rest").count().where(F.col("count") > BLOCK).select(
        F.col("_bit").alias("_b"), F.col("_rest").alias("_r"), F.ceil(F.col("count") / BLOCK).cast("int").alias("_n")
    ).checkpoint()
    # A large group is cut into n blocks, and every two blocks meet in one cell.
    own = F.pmod(F.xxhash64("_f"), F.col("_n")).cast("int")
    cells = F.when(F.col("_n").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("_n") - 1), lambda i: F.least(i, own) * F.col("_n") + F.greatest(i, own)))
    joined = entries.join(bounded_broadcast(large, 100_000),
                          (F.col("_bit") == F.col("_b")) & (F.col("_rest") == F.col("_r")), "left")
    dealt = joined.select("_f", "_bit", "_rest", F.explode(cells).alias("_cell"))
    dealt = dealt.repartition("_rest", "_bit", "_cell").sortWithinPartitions("_rest", "_bit", "_cell")
    return near_links(dealt, max_bits)


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key among all documents that can be
    reached over links of at most ``max_bits`` differing bits, the document
    included. Documents without words (null, empty, blank) have fingerprint
    zero and are linked like any other. Rows with a null key join their
    component but never name it. An empty table gives an empty result. The
    session needs a checkpoint folder.
    """
    marked = fingerprints(docs, key, text, shingle_words).checkpoint()
    nodes = marked.groupBy("_f").agg(F.min(key).alias("_first")).checkpoint()
    roots = connected_components(link_fingerprints(nodes.select("_f"), max_bits))
    grouped = nodes.join(roots, F.col("_f") == F.col("node"), "left").select(
        "_f", "_first", F.coalesce("root", "_f").alias("_root"))
    smallest = grouped.groupBy("_root").agg(F.min("_first").alias("component_id"))
    named = grouped.join(smallest, "_root").select(F.col("_f").alias("_g"), "component_id")
    return marked.join(named, F.col("_f") == F.col("_g")).select(
        key, F.lower(F.lpad(F.hex("_f"), 16, "0")).alias("fingerprint"), "component_id")
