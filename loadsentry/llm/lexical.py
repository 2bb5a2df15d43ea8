"""Ranked word search by scanning the documents, without an index of them.

An Aho-Corasick automaton of all words of all items runs over every text. Each
word stands between blanks in it, so that only whole words match; what it finds
leads to the items that hold the word. The documents are read twice: once for
the number of documents that hold each word, once for the scores, of which
every task keeps only the best.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsentry.llm.licenses import FOLD
from loadsentry.llm.ranking import best_rows, ranked
from loadsentry.llm.text import ascii_lower, plain_words

# Words of items that one automaton holds; items with more in all are searched for in several turns.
ITEM_WORDS = 200_000
# Pairs of a document and an item's word that are scored at once.
SCORED_PAIRS = 2_000_000
# Ids under which the scan reports documents with words, and words in all.
ALL_DOCUMENTS, ALL_WORDS = -1, -2


class WordScanner:
    """Counts the given words in texts; built once per task."""

    def __init__(self, words: list[str]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for i, word in enumerate(words):
            # One character per byte, as in the texts.
            self.automaton.add_word(f" {word} ".encode().decode("latin-1"), i)
        self.automaton.make_automaton()

    def scan(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of words of each text; and for each given word in a text: the text's place, the word, how often."""
        sizes, found = [], []
        for text in texts:
            line = text.translate(FOLD)
            sizes.append(len(line.split()))
            found.append(Counter(word for _, word in self.automaton.iter(f" {line.decode('latin-1')} ")))
        different = np.array([len(f) for f in found], np.int64)
        total = int(different.sum())
        return (np.array(sizes, np.int64), np.repeat(np.arange(len(found)), different),
                np.fromiter(chain.from_iterable(found), np.int64, total),
                np.fromiter(chain.from_iterable(f.values() for f in found), np.int64, total))


def document_frequencies(texts: DataFrame, words: list[str]) -> dict[int, int]:
    """How many texts hold each of ``words``, by place; and the totals of :data:`ALL_DOCUMENTS` and :data:`ALL_WORDS`."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner, holding = WordScanner(shared.value), np.zeros(len(shared.value), np.int64)
        documents = total = 0
        for batch in batches:
            sizes, _, word, _ = scanner.scan(batch["text"])
            holding += np.bincount(word, minlength=len(holding))
            documents += int((sizes > 0).sum())
            total += int(sizes.sum())
        held = np.flatnonzero(holding)
        yield pd.DataFrame({"word": np.append(held, [ALL_DOCUMENTS, ALL_WORDS]),
                            "n": np.append(holding[held], [documents, total])})

    rows = texts.select("text").mapInPandas(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in rows.collect()}


def search_together(texts: DataFrame, pairs: pd.DataFrame, top: int) -> DataFrame:
    """The best documents (``key``, ``score``) of each item (``query``), whose words ``pairs`` lists with their repeats."""
    item, ids = pd.factorize(pairs["id"])
    code, words = pd.factorize(pairs["word"])
    by_word, held_by = np.argsort(code, kind="stable"), np.bincount(code)
    starts, words, items = np.cumsum(held_by) - held_by, list(words), len(ids)
    counts = document_frequencies(texts, words)
    documents, total = counts.get(ALL_DOCUMENTS, 0), counts.get(ALL_WORDS, 0)
    df = np.array([counts.get(i, 0) for i in range(len(words))], np.int64)
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
    known = texts.sparkSession.sparkContext.broadcast((
        words, weight, starts, held_by, item[by_word], pairs["repeats"].to_numpy(np.float64)[by_word], np.array(ids)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, weight, starts, held_by, item, repeats, ids = known.value
        scanner, at_once = WordScanner(words), max(1, SCORED_PAIRS // max(len(item), items))
        least = np.ones(items)  # the score that an item's next document must reach
        best, waiting, rows = None, [], 0
        for batch in batches:
            for at in range(0, len(batch), at_once):
                part = batch.iloc[at:at + at_once]
                sizes, text, word, tf = scanner.scan(part["text"])
                length = 75 + 25 * sizes * documents // max(total, 1)
                worth = weight[word] * (1_000_000_000 * tf // (1000 * tf + 12 * length[text]))
                n = held_by[word]
                place = np.repeat(starts[word] - np.cumsum(n) + n, n) + np.arange(n.sum())
                # Sums stay far below 2 ** 53, so they are exact.
                scores = np.bincount(np.repeat(text, n) * items + item[place], np.repeat(worth, n) * repeats[place],
                                     len(part) * items).reshape(-1, items)
                doc, of = np.nonzero(scores >= least)
                waiting.append(pd.DataFrame({"query": of, "key": part["key"].to_numpy()[doc],
                                             "score": scores[doc, of].astype(np.int64)}))
                rows += len(of)
                if rows > SCORED_PAIRS // 10:
                    best = best_rows(pd.concat([best, *waiting]), top)
                    full = best[best.groupby("query").cumcount() == top - 1]
                    least[full["query"]] = full["score"]
                    waiting, rows = [], 0
        if best is not None or waiting:
            best = best_rows(pd.concat([best, *waiting]), top)
            yield best.assign(query=ids[best["query"]])

    keyed = texts.where("key is not null")
    return keyed.mapInPandas(score, f"query bigint, key {texts.schema['key'].dataType.simpleString()}, score bigint")


def search_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                     item_text: str = "text", top: int = 20) -> DataFrame:
    """For each item, the ``top`` documents that match its words best: ``item``, ``rank``, ``key`` and ``score``.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z in lower case. A word counts more the fewer documents hold it,
    and the more often it occurs in a document for the document's length;
    an item's repeated words count each time. All numbers are integers but
    the logarithm of a word's weight. Equal scores go by ``key``. Only scores above
    0 appear, so null or blank items have no rows. Documents with a
    null ``key`` count for the weights but are not ranked. Items that repeat in
    both columns are answered once; different texts under one id, each for itself.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    asked = items.select(F.col(item).alias("name"), F.col(item_text).alias("text")).distinct()
    words = asked.select("name", F.xxhash64("name", "text").alias("id"), F.explode(plain_words(ascii_lower(F.col("text")))).alias("word"))
    words = words.groupBy("name", "id", "word").agg(F.count(F.lit(1)).alias("repeats")).checkpoint()
    turns = -(-words.count() // ITEM_WORDS)
    found = []
    for turn in range(turns):
        part = words.where(F.pmod("id", F.lit(turns)) == turn).select("id", "word", "repeats").toPandas()
        if len(part):
            found.append(search_together(texts, part, top))
    if not found:
        found = [texts.select(F.lit(0).cast("bigint").alias("query"), "key", F.lit(0).cast("bigint").alias("score")).limit(0)]
    named = words.select(F.col("id").alias("query"), "name").distinct()
    return ranked(reduce(DataFrame.unionByName, found), top).join(named, "query").select(
        F.col("name").alias(item), "rank", F.col("key").alias(key), "score")
