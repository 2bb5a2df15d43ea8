"""Language identification in two steps: the language family, then the language within it.

Both steps are linear support vector machines, one for every two classes, over
the character trigrams of the whole text. They are trained on a bounded sample
of labelled rows; everything else runs inside Spark tasks.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Families of languages by ISO 639-1 code. A language not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk bs",
    "indic": "hi bn mr gu pa ne ur",
    "turkic": "tr az kk uz",
    "uralic": "fi et hu",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNKNOWN = "und"
BUCKETS = 4096
LETTER = re.compile(r"[^\W\d_]")


def trigram_rates(text: str) -> np.ndarray:
    """Square roots of hashed trigram counts, scaled to length 1."""
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    h = (c[:-2] * np.uint32(2654435761) + c[1:-1] * np.uint32(2246822519) + c[2:] * np.uint32(3266489917)) >> np.uint32(20)
    x = np.sqrt(np.bincount(h, minlength=BUCKETS)).astype(np.float32)
    return x / np.linalg.norm(x)


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights, the last one the offset, of a linear SVM with squared hinge loss; ``y`` is 1 or -1.

    Both classes count alike. Accelerated gradient steps from zero, so equal
    data give equal weights.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - (penalty * ahead - 2 * x.T @ (weight * y * slack)) / (penalty + 4)
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


@dataclass
class OneVersusOne:
    """A classifier of every two ``labels``."""

    labels: list[str]
    weights: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray) -> OneVersusOne:
        labels = sorted(set(y))
        weights = [fit_svm(x[(y == a) | (y == b)], np.where(y == a, 1.0, -1.0)[(y == a) | (y == b)].astype(np.float32))
                   for a, b in combinations(labels, 2)]
        return OneVersusOne(labels, np.array(weights, np.float32).reshape(len(weights), BUCKETS + 1))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the best label of each row, and its mean chance against the others."""
        n = len(self.labels)
        if n == 1:
            return np.zeros(len(x), int), np.ones(len(x))
        chance = 1 / (1 + np.exp(-4 * (x @ self.weights[:, :-1].T + self.weights[:, -1])))
        total = np.zeros((len(x), n))
        for k, (i, j) in enumerate(combinations(range(n), 2)):
            total[:, i] += chance[:, k]
            total[:, j] += 1 - chance[:, k]
        best = total.argmax(axis=1)
        return best, total[np.arange(len(x)), best] / (n - 1)


@dataclass
class LanguageModel:
    """One classifier of families and, for each family, one of its languages."""

    families: OneVersusOne
    languages: dict[str, OneVersusOne]

    @staticmethod
    def fit(x: np.ndarray, languages: np.ndarray) -> LanguageModel:
        family = np.array([FAMILY_OF.get(v, v) for v in languages])
        return LanguageModel(OneVersusOne.fit(x, family), {
            f: OneVersusOne.fit(x[family == f], languages[family == f]) for f in set(family)})

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        family, score = self.families.predict(x)
        out = np.empty(len(x), object)
        for i in set(family):
            own = family == i
            within = self.languages[self.families.labels[i]]
            best, chance = within.predict(x[own])
            out[own] = [within.labels[b] for b in best]
            score[own] *= chance
        return list(out), score


def train_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    sample_rows: int = 4000) -> LanguageModel | None:
    """Fit on at most ``sample_rows`` texts, or one for each language if these are more; None without any.

    Every language gets the same number as far as it has so many different
    texts; copies count once. Texts are drawn by their hash. Rows without text,
    letters or language are left out.
    """
    digest = F.xxhash64(text)
    good = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[lang]: r["count"] for r in labelled.where(
        F.col(lang).isNotNull() & F.col(text).isNotNull()).groupBy(lang).agg(
            F.count_distinct(digest).alias("count")).collect()}
    if not counts:
        return None
    scale = 1_000_000
    most = max(1, sample_rows // len(counts))
    share = F.lit(0)
    for value, count in counts.items():
        share = F.when(F.col(lang) == value, int(scale * (1.2 * most + 10) / count) + 1).otherwise(share)
    # A few more than needed are drawn, as their number varies, and then cut to the same for all.
    some = good.where(F.pmod(digest, F.lit(scale)) < share).select(lang, text, digest.alias("_h")).dropDuplicates([lang, "_h"])
    place = F.row_number().over(Window.partitionBy(lang).orderBy("_h"))
    drawn = some.withColumn("_place", place).where(F.col("_place") <= most).select(lang, text)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch[lang], "x": [trigram_rates(t).astype(np.float16).tobytes() for t in batch[text]]})

    rows = drawn.mapInPandas(features, "lang string, x binary").toPandas().sort_values(["lang", "x"])
    if rows.empty:
        return None
    x = np.stack([np.frombuffer(v, np.float16) for v in rows["x"]]).astype(np.float32)
    return LanguageModel.fit(x, rows["lang"].to_numpy(str))


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the whole text.

    Null text and text without a letter give ``und`` with score 0, as does a
    missing model. Columns of ``docs`` with these names are replaced.
    """
    # With the code of its classes, which workers may not have.
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = pickle.loads(shared.value)
        for batch in batches:
            langs, scores = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            readable = [i for i, t in enumerate(batch) if known and LETTER.search(t)]
            for at in range(0, len(readable), 256):
                rows = readable[at:at + 256]
                langs[rows], scores[rows] = known.predict(np.stack([trigram_rates(batch.iloc[i]) for i in rows]))
            yield pd.DataFrame({"lang_pred": langs, "score": scores})

    found = F.pandas_udf(run, "lang_pred string, score double")
    return docs.drop("lang_pred", "score").withColumn(
        "_l", found(F.coalesce(F.col(text), F.lit("")))).select("*", "_l.*").drop("_l")
