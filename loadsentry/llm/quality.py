"""Quality rules whose limits adapt to each language and source.

Two kinds of rule decide whether a document stays:

* fixed rules that hold everywhere: at least :data:`MIN_WORDS` words, and at
  most a fifth of the words inside five-word passages that the text repeats;
* adaptive rules: for each language and source, mergeable quantile sketches
  summarise how symbols, word lengths and repeated lines are distributed, and
  a document fails when it lies far outside what is usual there.

The sketches are combined before the shuffle, so one source may hold any share
of the rows. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsentry.llm.text import blank_words, bounded_broadcast, let

MIN_WORDS = 10
WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = r"[#*$%&|<>]"
SKETCH_K = 200
# Rates per document and the least spread each is given, so that a rate that is
# nearly constant within a source does not reject harmless deviations.
RATES = {"symbol_rate": 0.05, "word_length": 0.75, "dup_line_rate": 0.1}
# A document fails beyond this many spreads from the middle half of its source.
FENCE = 4.0
# Texts of this many words get twice the room.
SHORT = 20
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: Column) -> Column:
    """How many words lie in a :data:`WINDOW`-word passage that the array ``words`` holds twice or more.

    Windows are compared by 64-bit hash within the row. Rows whose windows all
    differ, nearly all of them, end at the first comparison.
    """
    def hashes(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - F.lit(WINDOW))
        return F.transform(at, lambda i: F.xxhash64(*[F.get(w, i + F.lit(k)) for k in range(WINDOW)]))

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: F.aggregate(starts(s), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add,
                                                  lambda acc: acc["n"]))

    def starts(s: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(
            F.filter(s, lambda x, i: same(x, i - F.lit(1)) | same(x, i + F.lit(1))), lambda x: x["i"]))

    def add(acc: Column, p: Column) -> Column:
        end = p + F.lit(WINDOW)
        return F.struct((acc["n"] + end - F.greatest(p, acc["end"])).alias("n"), end.alias("end"))

    found = let(words, lambda w: F.when(F.size(w) > WINDOW, let(hashes(w), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)))))
    return F.coalesce(found, F.lit(0)).cast("bigint")


def text_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of :data:`MEASURES` (bigint) and ``base_failed`` for every row; null text has no words.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters
    of :data:`SYMBOLS`, ``n_dup_lines`` the lines with a word that equal an
    earlier line. Existing columns of these names are replaced.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    df = df.drop(*MEASURES, "base_failed").withColumn("_w", blank_words(t))
    df = df.withColumn("n_words", F.size("_w").cast("bigint"))
    df = df.withColumn("word_chars", F.length(F.array_join("_w", "")).cast("bigint"))
    df = df.withColumn("n_symbols", F.regexp_count(t, F.lit(SYMBOLS)).cast("bigint"))
    df = df.withColumn("_l", F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    df = df.withColumn("n_dup_lines", (F.size("_l") - F.size(F.array_distinct("_l"))).cast("bigint"))
    df = df.withColumn("n_repeat_words", repeated_words(F.col("_w"))).drop("_w", "_l")
    return df.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT))


def rates() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {"symbol_rate": F.col("n_symbols") / words, "word_length": F.col("word_chars") / words,
            "dup_line_rate": F.col("n_dup_lines") * 10 / words}


def adaptive_limits(measured: DataFrame, groups: list[str]) -> DataFrame:
    """One row per group with ``limits``: the lowest and highest usual value of each rate.

    Learned from the documents that pass the fixed rules. Null group values
    form a group of their own.
    """
    good = measured.where(~F.col("base_failed"))
    sketches = good.groupBy(*groups).agg(*[
        F.kll_sketch_agg_double(rate, F.lit(SKETCH_K)).alias(name) for name, rate in rates().items()])
    at = lambda name, q: F.kll_sketch_get_quantile_double(F.col(name), F.lit(q))
    limits = []
    for name, least in RATES.items():
        spread = F.greatest(at(name, 0.75) - at(name, 0.25), F.lit(least)) * FENCE
        limits += [(at(name, 0.25) - spread).alias(f"{name}_low"), (at(name, 0.75) + spread).alias(f"{name}_high")]
    return sketches.select(*groups, F.struct(*limits).alias("limits"))


def judge(measured: DataFrame, groups: tuple[str, ...] = ("lang", "source"),
          max_broadcast_rows: int = 100_000) -> DataFrame:
    """Add ``kept`` to rows that carry the columns of :func:`text_measures`.

    ``kept`` is false if a fixed rule fails or a rate lies outside the limits
    of the row's group. A group without any document that passes the fixed
    rules has no limits, and there the fixed rules alone decide. Repeated rows
    are judged one by one; an empty table gives an empty result.
    """
    limits = adaptive_limits(measured, list(groups))
    renamed = limits.select(F.col("limits").alias("_limits"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)])
    match = F.lit(True)
    for i, g in enumerate(groups):
        match = match & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    joined = measured.join(bounded_broadcast(renamed, max_broadcast_rows), match, "left")
    # Rates of short texts vary more, so their limits lie further out.
    slack = FENCE * SHORT / F.greatest(F.col("n_words"), F.lit(1))
    usual = F.lit(True)
    for name, rate in rates().items():
        low, high = F.col(f"_limits.{name}_low"), F.col(f"_limits.{name}_high")
        usual = usual & F.coalesce(rate.between(low - slack * RATES[name], high + slack * RATES[name]), F.lit(True))
    return joined.withColumn("kept", ~F.col("base_failed") & usual).drop(
        "_limits", *[f"_g{i}" for i in range(len(groups))])


def quality_rules(docs: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Every row of ``docs`` with its measures, ``base_failed`` and ``kept``.

    The texts are measured twice, once for the limits and once for the
    verdicts, which is cheaper than keeping a second copy of the corpus.
    Callers who need no text afterwards can write the columns of
    :func:`text_measures` once and call :func:`judge` on them.
    """
    return judge(text_measures(docs, text), groups)
