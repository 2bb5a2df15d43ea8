"""Token counts that follow edits without encoding whole documents again.

A document is cut before every word and its pre-token segments are kept as a
tree: each leaf holds the characters and tokens of about :data:`LEAF` characters
of text, each node above the sums of its two children. An edit changes the
leaves it touches and at most the next one, because a pre-token never reaches
past the white space after it. Only their text is encoded, and only the sums
above them change.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsentry.llm.bpe import TextEncoder

LEAF = 512
# Where a leaf may begin: white space after a word. No pre-token spans such a place.
CUT = re.compile(r"(?<=[^\s\x00-\x20\x85])(?= [^\W\d_])")
EDIT = "array<struct<start:int,removed:int,inserted:string>>"


def cut_leaves(text: str) -> list[str]:
    """``text`` in pieces of at least :data:`LEAF` characters, except the last, that can be encoded one by one."""
    pieces, start = [], 0
    while found := CUT.search(text, start + LEAF):
        pieces.append(text[start:found.start()])
        start = found.start()
    return [*pieces, text[start:]]


class SegmentTree:
    """Sums over the leaves of one document; ``sums`` has a row (characters, tokens) per node, the root at 1."""

    def __init__(self, leaves: list[tuple[int, int]]):
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width:self.width + len(leaves)] = leaves
        for node in range(self.width - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position`` (or the last one with text) and where it starts."""
        node, start = 1, 0
        position = min(position, int(self.sums[1, 0]) - 1)
        while node < self.width:
            node *= 2
            if position >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.width, start

    def update(self, leaf: int, chars: int, tokens: int) -> None:
        """Set a leaf and the sums above it."""
        node = leaf + self.width
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2


def apply_edit(text: str, tree: SegmentTree, encoder: TextEncoder, start: int, removed: int, inserted: str) -> tuple[str, int]:
    """The edited text, with ``tree`` brought up to date, and how many characters were encoded for it."""
    start = min(max(start, 0), len(text))
    stop = min(start + max(removed, 0), len(text))
    first, begin = tree.find(max(start - 1, 0)) if text else (0, 0)
    last, last_begin = tree.find(stop) if text else (0, 0)
    end = last_begin + int(tree.sums[last + tree.width, 0])
    new = text[:start] + inserted + text[stop:]
    region = new[begin:end + len(new) - len(text)]
    # The region begins and ends where a word begins, unless the edit took that word's first letters.
    while end < len(text) and not CUT.match(new, begin + len(region)):
        last, last_begin = tree.find(end)
        end = last_begin + int(tree.sums[last + tree.width, 0])
        region = new[begin:end + len(new) - len(text)]
    tree.update(first, len(region), len(encoder.encode(region)))
    for leaf in range(first + 1, last + 1):
        tree.update(leaf, 0, 0)
    return new, len(region)


def build_trees(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``docs`` with ``leaves``, the characters and tokens of each leaf; null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = TextEncoder(shared.value)
        for batch in batches:
            yield pd.Series([[{"chars": len(p), "tokens": len(encoder.encode(p))} for p in cut_leaves(t)] for t in batch])

    trees = F.pandas_udf(run, "array<struct<chars:int,tokens:int>>")
    return docs.drop("leaves").withColumn("leaves", trees(F.coalesce(F.col(text), F.lit(""))))


def recount(trees: DataFrame, model: str, text: str = "text", edits: str = "edits") -> DataFrame:
    """Apply each row's ``edits`` in order to its text and token counts.

    ``edits`` is an array of (``start``, ``removed``, ``inserted``) in code
    points of the text as the edits before it left it; null means none, and
    positions outside the text are moved to its ends. Replaces ``text`` and
    ``leaves`` (emptied leaves are dropped) and adds ``tokens_before``,
    ``n_tokens`` and ``n_encoded``, the characters that were encoded.
    """
    shared = trees.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(shared.value)
        for batch in batches:
            yield pd.DataFrame([edited(encoder, *row) for row in zip(*batch, strict=True)],
                               columns=["text", "leaves", "tokens_before", "n_tokens", "n_encoded"])

    def edited(encoder: TextEncoder, body: str, leaves: list[dict], changes: list[dict]) -> tuple:
        tree = SegmentTree([(x["chars"], x["tokens"]) for x in leaves])
        before, encoded = int(tree.sums[1, 1]), 0
        for change in changes:
            body, n = apply_edit(body, tree, encoder, change["start"] or 0, change["removed"] or 0, change["inserted"] or "")
            encoded += n
        kept = [{"chars": int(c), "tokens": int(t)} for c, t in tree.sums[tree.width:] if c] or [{"chars": 0, "tokens": 0}]
        return body, kept, before, int(tree.sums[1, 1]), encoded

    apply = F.pandas_udf(run, "text string, leaves array<struct<chars:int,tokens:int>>, tokens_before bigint, "
                              "n_tokens bigint, n_encoded bigint")
    none = F.array().cast(EDIT)
    done = trees.drop("tokens_before", "n_tokens", "n_encoded").withColumn("_e", apply(
        F.coalesce(F.col(text), F.lit("")), "leaves", F.coalesce(F.col(edits).cast(EDIT), none)))
    return done.withColumns({text: F.col("_e.text"), "leaves": F.col("_e.leaves"), "tokens_before": F.col("_e.tokens_before"),
                             "n_tokens": F.col("_e.n_tokens"), "n_encoded": F.col("_e.n_encoded")}).drop("_e")
