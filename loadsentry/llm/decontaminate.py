"""Find benchmark passages inside training documents.

A benchmark item is the set of its windows of :data:`WINDOW` consecutive words.
Each window is in turn a list of shingles of :data:`SHINGLE` words, and a
document can only hold the window if it holds every one of them. So it is
enough to look up one: shingles are ordered by how rare they are in the whole
corpus, and the rarest of each window is its prefix. Where it occurs, the
window must lie wholly inside the document (length and positional bounds), and
then its words are compared exactly.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsentry.llm.text import ascii_lower, bounded_broadcast, plain_words

WINDOW = 13
SHINGLE = 4
# A document is contaminated when at least one word in this many is hit.
LEAST_SHARE = 20
# Benchmark shingles looked up in one pass over the corpus; more take more passes.
SHINGLES_PER_PASS = 1_000_000


def words_hash(words: Column, at: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(words, at + F.lit(k)) for k in range(size)])


def benchmark_windows(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """Distinct windows: ``window`` (their words, space-joined), ``len`` and the ``items`` (as text) that have them."""
    words = benchmark.select(F.col(item).cast("string").alias("_i"), plain_words(
        ascii_lower(F.coalesce(F.col(text), F.lit("")))).alias("_w")).where(F.size("_w") > 0)
    last = F.greatest(F.size("_w") - F.lit(WINDOW), F.lit(0))
    slices = words.select("_i", "_w", F.explode(F.sequence(F.lit(0), last)).alias("_at")).select(
        "_i", F.slice("_w", F.col("_at") + 1, F.lit(WINDOW)).alias("_s"))
    return slices.groupBy(F.array_join("_s", " ").alias("window"), F.size("_s").alias("len")).agg(
        F.collect_set("_i").alias("items"))


def window_shingles(windows: DataFrame) -> DataFrame:
    """Every shingle of every window with its ``offset``; a window shorter than a shingle is one shingle."""
    words = F.split("window", " ")
    cases = [windows.where(F.col("len") >= SHINGLE if size == SHINGLE else F.col("len") == size).select(
        "window", "len", F.lit(size).alias("size"), words.alias("_w"),
        F.explode(F.sequence(F.lit(0), F.col("len") - size)).alias("offset")).select(
        "window", "len", "size", "offset", words_hash(F.col("_w"), F.col("offset"), size).alias("shingle"))
        for size in range(1, SHINGLE + 1)]
    out = cases[0]
    for case in cases[1:]:
        out = out.unionByName(case)
    return out


def shingle_places(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Where documents hold benchmark shingles, with the words around each place.

    ``docs`` has ``_k``, ``_x`` and ``_text``. The corpus is read once for each
    shingle length in use and each :data:`SHINGLES_PER_PASS` shingles.
    """
    wanted = shingles.select("size", "shingle").distinct()
    sizes = {r["size"]: r["count"] for r in wanted.groupBy("size").count().collect()}
    found = None
    for size, count in sorted(sizes.items()):
        passes = count // SHINGLES_PER_PASS + 1
        for k in range(passes):
            part = wanted.where((F.col("size") == size) & (F.pmod("shingle", F.lit(passes)) == k)).select("shingle")
            words = docs.select("_k", "_x", plain_words(ascii_lower(F.col("_text"))).alias("_w"))
            each = words.select("_k", "_x", "_w", F.posexplode("_w").alias("_at", "_word")).select(
                "_k", "_x", "_w", "_at", words_hash(F.col("_w"), F.col("_at"), size).alias("shingle"))
            first = F.greatest(F.col("_at") - (WINDOW - 1), F.lit(0))
            held = each.join(F.broadcast(part), "shingle").where(F.col("_at") <= F.size("_w") - size).select(
                "_k", "_x", "_at", "shingle", F.lit(size).alias("size"), F.size("_w").alias("_n"), first.alias("_first"),
                F.slice("_w", first + 1, F.lit(2 * WINDOW)).alias("_around"))
            found = held if found is None else found.unionByName(held)
    return found


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with what each row shares with the benchmark.

    Added columns: ``n_words``; ``n_hit``, the words inside an occurrence of
    any window; ``n_items``, the items with such a window; ``items_sha256`` of
    their ids, sorted as text and joined by commas; and ``contaminated``: at
    least a twentieth of the words is hit. Case of A-Z is ignored. Null text
    has no words and is clean; null items are skipped; rows with equal key and
    text get equal results; columns of ``docs`` with these names are replaced.
    The session needs a checkpoint folder.
    """
    docs = docs.drop("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    body = F.coalesce(F.col(text), F.lit(""))
    windows = benchmark_windows(benchmark, item, item_text).checkpoint()
    shingles = window_shingles(windows)
    places = shingle_places(docs.select(F.col(key).alias("_k"), F.xxhash64(body).alias("_x"), body.alias("_text")), shingles)
    result = docs.withColumns({"_x": F.xxhash64(body), "n_words": F.size(plain_words(body)).cast("bigint")})
    if places is None:
        hits = result.select(F.col(key).alias("_k"), F.col("_x").alias("_y"), F.lit(0).cast("bigint").alias("n_hit"),
                             F.array().cast("array<string>").alias("_items")).limit(0)
    else:
        places = places.checkpoint()
        rarity = places.groupBy("size", "shingle").count()
        prefix = shingles.join(rarity, ["size", "shingle"], "left").groupBy("window", "len").agg(F.min_by(
            F.struct("size", "shingle", "offset"),
            F.struct(F.coalesce("count", F.lit(0)), "shingle", "offset")).alias("_p")).select("window", "len", "_p.*")
        prefix = prefix.join(windows.select("window", "items"), "window")
        start = F.col("_at") - F.col("offset")
        inside = (start >= 0) & (start + F.col("len") <= F.col("_n"))
        same = F.array_join(F.slice("_around", start - F.col("_first") + 1, F.col("len")), " ") == F.col("window")
        found = places.join(bounded_broadcast(prefix, 100_000), ["size", "shingle"]).where(inside).where(same).select(
            "_k", "_x", start.alias("_start"), (start + F.col("len")).alias("_end"), "items")
        earlier = Window.partitionBy("_k", "_x").orderBy("_start", "_end").rowsBetween(Window.unboundedPreceding, -1)
        reached = F.coalesce(F.max("_end").over(earlier), F.lit(0))
        fresh = F.greatest(F.col("_end") - F.greatest(F.col("_start"), reached), F.lit(0))
        hits = found.withColumn("_fresh", fresh).groupBy("_k", F.col("_x").alias("_y")).agg(
            F.sum("_fresh").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("_items"))
    joined = result.join(hits, F.col(key).eqNullSafe(F.col("_k")) & (F.col("_x") == F.col("_y")), "left")
    items = F.coalesce("_items", F.array().cast("array<string>"))
    return joined.withColumns({
        "n_hit": F.coalesce("n_hit", F.lit(0)), "n_items": F.size(items).cast("bigint"),
        "items_sha256": F.sha2(F.array_join(F.sort_array(items), ","), 256),
    }).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * LEAST_SHARE >= F.col("n_words"))).drop(
        "_k", "_x", "_y", "_items")
