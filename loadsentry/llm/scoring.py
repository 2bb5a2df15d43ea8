"""How likely documents are, by word counts and by a self-attention model of the corpus.

Both are learned from all words of the documents marked for training. Every
Spark task trains the attention model on its own part, and the weights are averaged.

Words are what lies between ASCII white space, with A-Z in lower case; every text
ends with one more token.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsentry.llm.attention import Attention, windows_of
from loadsentry.llm.bpe import TextEncoder

# The most frequent words, whose counts every task holds; those of others are joined.
HEAD_WORDS = 131_072
# The most frequent subwords are classes of their own, all others share a few.
OWN_CLASSES, SHARED_CLASSES = 111, 16
# How often the weights are averaged. Each text is trained on in one of the rounds.
ROUNDS = 3
# Bytes of the texts that are split into words together, and subwords that are learned or scored together.
SPLIT, PORTION = 4_000_000, 400_000


class Subwords:
    """Subword ids of normalised texts, their classes, and the chance of each id within its class."""

    def __init__(self, model: str, counts: dict[int, int], texts: int):
        self.encoder = TextEncoder(model)
        size = max([self.encoder.encoding.n_vocab, *counts]) + 1
        self.end = size
        self.first = np.zeros(size, bool)  # of a word, as all words are encoded with a space before them
        self.first[self.encoder.spaced] = True
        n = np.zeros(size + 1)
        n[list(counts)] = list(counts.values())
        n[self.end] = texts
        n += 1
        order = np.argsort(-n, kind="stable")
        rank = np.empty(len(n), int)
        rank[order] = np.arange(len(n))
        self.classes = np.where(rank < OWN_CLASSES, rank, OWN_CLASSES + rank % SHARED_CLASSES)
        self.classes[self.end] = OWN_CLASSES + SHARED_CLASSES
        total = np.bincount(self.classes, n)
        self.rates = total / total.sum()
        self.within = np.log(n / total[self.classes])


class Words:
    """The subwords of many words: how many each has, their classes in a row, and their chance within the classes.

    The first word stands for the end of a text.
    """

    def __init__(self, subwords: Subwords, words: list[str]):
        text = "".join([" " + w for w in words])
        # White space on both sides of a space, such as no-break spaces, would be encoded with it.
        parts = [" " + w for w in words] if re.search(r"[^\S ] [^\S ]", text) else [text]
        ids = np.concatenate([subwords.encoder.encode(p) for p in parts])
        starts = np.concatenate([[0], np.flatnonzero(subwords.first[ids]) + 1])
        ids = np.concatenate([[subwords.end], ids])
        self.sizes = np.diff(starts, append=len(ids))
        self.classes = subwords.classes[ids].astype(np.uint8)
        self.within = np.add.reduceat(subwords.within[ids], starts)

    def spell(self, rare: Words, words: np.ndarray, text: np.ndarray, texts: int) -> tuple[pa.Array, np.ndarray]:
        """Classes of each text, a byte each, and their summed chance within them.

        ``words`` are places of words, where those of ``rare`` follow these, and
        ``text`` is the number of each word's text, in order.
        """
        sizes = np.concatenate([self.sizes, rare.sizes])
        starts = (np.cumsum(sizes) - sizes)[words]
        n = sizes[words]
        classes = np.concatenate([self.classes, rare.classes])[np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())]
        ends = np.append(0, np.cumsum(np.bincount(text, n, texts))).astype(np.int32)
        spelled = pa.Array.from_buffers(pa.binary(), texts, [None, pa.py_buffer(ends), pa.py_buffer(classes)])
        return spelled, np.bincount(text, np.concatenate([self.within, rare.within])[words], texts)


def split_words(texts: pa.Array) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """For every :data:`SPLIT` bytes of texts: how many texts these are, all their words, and the number of each word's text."""
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // SPLIT
    starts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(texts)]
    for a, b in zip(starts, starts[1:]):
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts[a:b]))
        text, words = np.repeat(np.arange(b - a), pc.list_value_length(words)), words.flatten()
        found = pc.greater(pc.binary_length(words), 0)  # white space at either end leaves an empty word
        yield b - a, words.filter(found), text[found.to_numpy(zero_copy_only=False)]


def portions(texts: Iterable[bytes]) -> Iterator[list]:
    """The same texts in lists, each of which ends when it has :data:`PORTION` subwords."""
    part, length = [], 0
    for t in texts:
        part.append(t)
        length += len(t)
        if length >= PORTION:
            yield part
            part, length = [], 0
    if part:
        yield part


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """``word`` and its count ``n``. Tasks add up what they read before anything is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _texts, words, _text in split_words(batch.column(0)):
                yield pa.RecordBatch.from_arrays(pc.value_counts(words).flatten(), ["word", "n"])

    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> dict[str, int]:
    """The most frequent words and their counts, as many as come to at most ``most`` with all equally frequent ones.

    Frequencies that differ by less than a tenth count as equal, so that few
    numbers are enough to find the least one that belongs to them.
    """
    size = F.floor(F.log(F.col("n").cast("double")) * 10)
    least, words = None, 0
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        words += row["count"]
        if words > most:
            break
        least = row["size"]
    return {} if least is None else {r["word"]: r["n"] for r in counts.where(size >= least).collect()}


def subword_counts(counts: DataFrame, model: str) -> dict[int, int]:
    """How often each subword id occurs; at most the vocabulary comes to the driver."""
    shared = counts.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, total = TextEncoder(shared.value), np.zeros(1)
        for batch in batches:
            for n, words in batch.groupby("n")["word"]:
                part = np.bincount(encoder.encode(" " + " ".join(words))) * n
                total = np.pad(total, (0, max(0, len(part) - len(total))))
                total[:len(part)] += part
        found = np.flatnonzero(total)
        yield pd.DataFrame({"id": found, "n": total[found].astype(np.int64)})

    rows = counts.mapInPandas(encode, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    return {r["id"]: r["n"] for r in rows}


def spelled_texts(docs: DataFrame, text: str, head: dict[str, int], learned: tuple[str, dict[int, int], int]) -> DataFrame:
    """``docs`` with ``_s`` in place of the text, and a number ``_row``; see :class:`Words`.

    ``_s`` has the number of ``words``, the ``sum`` of log10 of count + 1 over those
    in ``head``, how many ``others`` there are, these ``rare`` words with spaces
    between them, and the text's ``classes`` and their chance ``within`` them.
    """
    words = list(head)
    logs = np.log10(np.array([*head.values(), 0]) + 1.0)  # the last is for words that are not in the head
    # With the code of its class, which workers may not have.
    known = docs.sparkSession.sparkContext.broadcast((words, logs, cloudpickle.dumps(Words(Subwords(*learned), words)), learned))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        head, logs, spelled, learned = known.value
        frequent, subwords = pickle.loads(spelled), Subwords(*learned)
        for batch in batches:
            places, found = pa.array(head, batch.type), []
            for n, words, text in split_words(batch):
                at = pc.fill_null(pc.index_in(words, places), -1).to_numpy()
                sums, missing = np.bincount(text, logs[at], n), at < 0
                others, left = words.filter(pa.array(missing)), np.bincount(text[missing], minlength=n)
                rare = Words(subwords, others.to_pylist())
                # The end of a text is the first of all words, and the first of the rare ones again.
                at = at.astype(np.int64) + 1
                at[missing] = len(head) + 2 + np.arange(len(others))
                total = np.bincount(text, minlength=n)
                ends = np.cumsum(total)
                classes, within = frequent.spell(rare, np.insert(at, ends, 0), np.insert(text, ends, np.arange(n)), n)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(left)), pa.int32()), others)
                found.append(pa.StructArray.from_arrays(
                    [pa.array(total), pa.array(sums), pa.array(left), pc.binary_join(lists, " "), classes, pa.array(within)],
                    ["words", "sum", "others", "rare", "classes", "within"]))
            yield pa.concat_arrays(found)

    spell = F.arrow_udf(run, "words bigint, sum double, others bigint, rare string, classes binary, within double")
    return docs.withColumn("_s", spell(F.coalesce(F.col(text), F.lit("")))).drop(text).withColumn(
        "_row", F.monotonically_increasing_id()).checkpoint()


def text_windows(texts: list[bytes], start: int) -> list[np.ndarray]:
    return [windows_of(np.frombuffer(t, np.uint8), start) for t in texts]


def train_attention(spelled: DataFrame, rates: np.ndarray) -> np.ndarray:
    """Weights of an :class:`Attention` model of :func:`spelled_texts`, trained on every position."""
    sc = spelled.sparkSession.sparkContext
    weights = Attention(rates).flat()
    for turn in range(ROUNDS):
        start = sc.broadcast((rates, weights))

        def fit(batches: Iterator[pd.DataFrame], start=start, turn=turn) -> Iterator[pd.DataFrame]:
            rates, weights = start.value
            local, n, draw = Attention(rates).load(weights), 0, np.random.default_rng(turn)
            for batch in batches:
                for texts in portions(batch["classes"]):
                    windows = np.concatenate(text_windows(texts, local.classes))
                    local.train(windows[draw.permutation(len(windows))])
                    n += len(windows)
            if n:
                flat = local.flat().astype(np.float64)
                yield pd.DataFrame({"i": np.arange(len(flat)), "w": flat * n, "n": n})

        texts = spelled.where(F.col("_row") % ROUNDS == turn).select("_s.classes")
        found = texts.mapInPandas(fit, "i int, w double, n bigint").groupBy("i").agg(
            (F.sum("w") / F.sum("n")).alias("w")).toPandas()
        if len(found):
            weights = found.sort_values("i")["w"].to_numpy(np.float32)
    return weights


def text_scores(docs: DataFrame, training: DataFrame | Column, model: str, text: str = "text") -> DataFrame:
    """``docs`` with how likely each text is, as learned from ``training``.

    ``training`` is a table of its own, or says which rows of ``docs`` to learn
    from, whose texts are then encoded only once.

    ``n_tokens``, the words and the end; ``n_known``, those that occur in
    ``training``; ``train_tokens``, the tokens there; ``base_score``, the sum
    of log10 of (count + 1) / (all + distinct + 1); and ``score``, the
    attention model's log10 probability of the text's subwords. Null text is
    empty: the end alone. With nothing to learn from, all tokens are unknown
    and classes equally likely. Columns of ``docs`` with these names are
    replaced. The session needs a checkpoint folder.
    """
    sc, own = docs.sparkSession.sparkContext, isinstance(training, Column)
    docs = docs.withColumn("_learn", training if own else F.lit(False)).drop(
        "n_tokens", "n_known", "train_tokens", "base_score", "score")
    training = docs.where("_learn") if own else training
    counts = word_counts(training, text).checkpoint()
    texts = training.count()
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    tokens, distinct = size["n"] + texts, size["words"] + (texts > 0)
    head, learned = frequent_words(counts, HEAD_WORDS), (model, subword_counts(counts, model), texts)
    rows = spelled_texts(docs, text, head, learned)
    rates = Subwords(*learned).rates
    weights = train_attention(rows.where("_learn") if own else spelled_texts(training.select(text), text, head, learned), rates)
    trained = sc.broadcast((rates, weights))

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        rates, weights = trained.value
        attention = Attention(rates).load(weights)
        for classes, within in batches:
            chances = [attention_chances(attention, part) for part in portions(classes)]
            yield pd.Series((np.concatenate(chances) + within.to_numpy()) / np.log(10))

    score = F.pandas_udf(run, "double")
    rare = rows.where("_s.others > 0").select("_row", F.explode(F.split("_s.rare", " ")).alias("word"))
    rare = rare.join(counts, "word").groupBy(F.col("_row").alias("_r")).agg(
        F.count(F.lit(1)).alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_sum"))
    scored = rows.select("*", F.col("_s.words").alias("_words"), F.col("_s.others").alias("_rare"), F.col("_s.sum").alias("_head"),
                         score("_s.classes", "_s.within").alias("score")).drop("_s", "_learn")
    n_tokens = F.col("_words") + 1
    base = F.col("_head") + F.coalesce("_sum", F.lit(0.0)) + float(np.log10(texts + 1)) - n_tokens * float(
        np.log10(tokens + distinct + 1))
    return scored.join(rare, F.col("_row") == F.col("_r"), "left").withColumns({
        "n_tokens": n_tokens,
        "n_known": F.col("_words") - F.col("_rare") + F.coalesce("_known", F.lit(0)) + int(texts > 0),
        "train_tokens": F.lit(tokens).cast("bigint"), "base_score": base, "score": F.col("score"),
    }).drop("_words", "_rare", "_head", "_row", "_r", "_known", "_sum")


def attention_chances(model: Attention, texts: list[bytes]) -> np.ndarray:
    """Log probability of the classes of each text."""
    windows = text_windows(texts, model.classes)
    starts = np.cumsum([0, *(len(w) for w in windows[:-1])])
    return np.add.reduceat(model.log_chances(np.concatenate(windows)).sum(axis=1, dtype=np.float64), starts)
