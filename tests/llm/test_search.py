"""Both searches against plain Python over whole tables."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadsentry.llm import impacts, lexical
from loadsentry.llm.jobs import table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_search(docs, items, top=20):
    counts = {key: Counter(words_of(text)) for key, text in docs}
    size = {key: sum(c.values()) for key, c in counts.items()}
    documents, total = sum(n > 0 for n in size.values()), sum(size.values())
    df = Counter(w for c in counts.values() for w in c)
    rows = []
    for item, text in items:
        scores = []
        for key, found in counts.items():
            score = 0
            for w in words_of(text):
                if found[w]:
                    m = 75 + 25 * size[key] * documents // total
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * df[w] + 1)))
                    score += weight * (1_000_000_000 * found[w] // (1000 * found[w] + 12 * m))
            if score:
                scores.append((-score, key))
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_lexical_search_equals_plain_scores(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    docs = table(spark, data_dir, "documents").select("doc_id", "text").dropDuplicates(["doc_id"]).checkpoint()
    items = table(spark, data_dir, "benchmark")
    found = lexical.search_documents(docs.repartition(5), items)
    assert sorted(map(tuple, found.collect())) == plain_search(docs.collect(), items.collect())


def test_lexical_search_in_several_turns_with_odd_rows(spark, documents, monkeypatch):
    # Made-up items: null, blank, repeated and longer than any document.
    items = [(1, None), (2, " .. "), (3, "One line one LINE"), (3, "One line one LINE"), (4, "ÉTÉ Été été"), (None, "things"),
             (5, "word1 is here " * 50)]
    monkeypatch.setattr(lexical, "ITEM_WORDS", 3)
    monkeypatch.setattr(lexical, "SCORED_PAIRS", 20)
    found = lexical.search_documents(documents, spark.createDataFrame(items, "item_id bigint, text string"))
    expected = plain_search([(r["doc_id"], r["text"]) for r in documents.collect()],
                            [(i or -1, t) for i, t in dict.fromkeys(items)])
    assert sorted((r[0] or -1, *r[1:]) for r in found.collect()) == expected
    assert lexical.search_documents(documents, spark.createDataFrame([], "item_id bigint, text string")).count() == 0
    assert lexical.search_documents(documents.limit(0), spark.createDataFrame(items, "item_id bigint, text string")).count() == 0


def plain_neighbours(rows, is_query, top=20):
    keys = np.array([k for k, _ in rows])
    vectors = np.array([[math.floor(64 * x) for x in v] for _, v in rows], np.int64)
    scores, expected = vectors @ vectors.T, []
    for i in np.flatnonzero([is_query(k) for k in keys]):
        best = [j for j in np.lexsort((keys, -scores[i])) if keys[j] != keys[i]][:top]
        expected += [(keys[i], rank, keys[j], scores[i, j]) for rank, j in enumerate(best, 1)]
    return sorted(expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_nearest_vectors_equal_brute_force(spark, folder, request, monkeypatch):
    monkeypatch.setattr(impacts, "SCORED_QUERIES", 7)
    monkeypatch.setattr(impacts, "SENT_QUERIES", 20)
    data = table(spark, request.getfixturevalue(folder), "embeddings").dropDuplicates(["vec_id"])
    usable = [(r["vec_id"], r["embedding"]) for r in data.collect()
              if r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    found = impacts.nearest_vectors(data, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == plain_neighbours(usable, lambda k: k % 20 == 0)


def test_search_stops_only_on_proof():
    rng = np.random.default_rng(3)
    for spread in (1, 4, 300):  # few sizes with many ties, usual ones, and more than a block tells apart
        vectors = np.rint(rng.standard_normal((2000, 24)) * spread * np.geomspace(1, 20, 24)).astype(np.int64)
        vectors[:300] = vectors[0]  # copies
        queries = vectors[::97]
        for query, found in zip(queries, impacts.ImpactIndex(vectors).candidates(queries, 21)):
            scores = vectors @ query
            assert set(np.flatnonzero(scores >= np.sort(scores)[-21])) <= set(found)
            assert len(found) < 2000 or spread == 1


def test_vectors_with_odd_values(spark):
    rows = [(0, [0.0, 0.0]), (20, [1.0, float("nan")]), (40, None), (1, [1.0, None]), (2, [float("inf"), 0.0]),
            (3, [0.5]), (4, [0.5, -0.01]), (60, [1.0, 1.0]), (60, [1.0, 1.0]), (5, []), (None, [1.0, 1.0])]
    table = spark.createDataFrame([(k, v, "x") for k, v in rows], "vec_id bigint, embedding array<float>, score string")
    found = impacts.nearest_vectors(table, F.col("vec_id") % 20 == 0, top=3)
    assert sorted(map(tuple, found.collect())) == [
        (0, 1, 3, 0), (0, 2, 4, 0), (0, 3, 5, 0), (60, 1, 3, 2048), (60, 2, 4, 1984), (60, 3, 0, 0)]
    assert impacts.nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
