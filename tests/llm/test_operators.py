"""Corpus operators against plain Python, round trips and held-out rows."""

import bisect
import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadsentry.llm import (alignment, decontaminate, edits, jobs, language, licenses, packing, pseudonyms, quality, scoring,
                            simhash, wrappers)
from loadsentry.llm.bpe import TextEncoder
from loadsentry.llm.components import connected_components

LOWER = {i: i + 32 for i in range(65, 91)}


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


def test_token_ids_equal_those_of_the_tokenizer(model):
    from tokenizers import Tokenizer

    own, other, draw = TextEncoder(model), Tokenizer.from_str(model), random.Random(2)
    other.encode_special_tokens = True
    parts = ["a", "b", " ", "\n", "\t", "\x1c", "\0", "é", "'s", "!", "1", "　", "\xa0", "\r\n", "<|endoftext|>", " the", "中", "😀"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 9)))
        assert own.encode(text).tolist() == other.encode(text, add_special_tokens=False).ids


def test_packing_leaves_no_gap_and_little_room(spark, documents, model):
    pieces = packing.token_pieces(documents, model, capacity=64).checkpoint()
    rows = packing.pack(pieces, 64).collect()
    sequences, encoder = defaultdict(list), TextEncoder(model)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 64 + 1
    total = Counter()
    for r in rows:
        total[r.doc_id] += r.length
    assert total == {r.doc_id: len(encoder.encode(r.text or "")) + 1 for r in documents.collect()}
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_packing_needs_no_more_sequences_than_best_fit():
    draw = random.Random(8)
    for spread in (60, 300, 900):
        lengths = Counter(min(1024, 1 + int(draw.expovariate(1 / spread))) for _ in range(5000))
        free = []  # best-fit decreasing, one piece at a time
        for n in sorted(lengths.elements(), reverse=True):
            at = bisect.bisect_left(free, n)
            bisect.insort(free, (free.pop(at) if at < len(free) else 1024) - n)
        places = packing.plan_places(lengths)
        held = Counter()
        for n, _, count, first, _ in places:
            held.update({first + i: n for i in range(count)})
        assert max(held.values()) <= 1024 and len(held) <= len(free)
        assert sum(held.values()) == sum(n * c for n, c in lengths.items())


def test_keys_of_pseudonyms_stay_secret(spark):
    # A made-up card number of 19 digits.
    docs = spark.createDataFrame([("Card 6304000000000000000 is mine.",)], "text string")
    keys = {jobs.pseudonym_key(spark) for _ in range(2)}
    assert len(keys) == 2
    for key in keys:
        changed = pseudonyms.pseudonymize(docs, key)
        assert key not in changed._jdf.queryExecution().toString()
        text = changed.first().text
        assert text != docs.first().text and pseudonyms.pseudonymize(changed.select("text"), key, inverse=True).first().text == docs.first().text


def test_pipeline_keeps_clean_documents_with_all_their_columns(spark, tiny_dir, tmp_path):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").selectExpr(
        "*", "-doc_id n_words", "'mine' kept", "1 contaminated", "'x' n_replaced")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tiny_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all((r.n_words, r.kept, r.contaminated, r.n_replaced) == (-r.doc_id, "mine", 1, "x") for r in rows)
        docs = spark.createDataFrame(rows, docs.schema)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in rows}
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)


def test_quality_measures_equal_plain_counts(documents):
    for r in quality.quality_rules(documents).collect():
        w = words(r.text)
        windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        hit = {i + k for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in (r.text or "").split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), len(hit))
        assert r.base_failed == (len(w) < 10 or 100 * len(hit) > 20 * len(w)) and not (r.kept and r.base_failed)


def test_quality_limits_follow_each_source(spark):
    # Made-up texts: one source writes with many signs, the other hardly ever.
    rows = [(s, "en", " ".join(f"w{i}{k}{'#' * n}" for k in range(50))) for s, n in (("code", 1), ("news", 0)) for i in range(40)]
    rows.append(("news", "en", " ".join(f"v{k}#" for k in range(50))))
    judged = quality.quality_rules(spark.createDataFrame(rows, "source string, lang string, text string")).collect()
    assert [r.text[:2] for r in judged if not r.kept] == ["v0"]


def test_benchmark_overlap_equals_brute_force(spark, documents):
    long = " ".join(f"item{i} word" for i in range(12))
    items = spark.createDataFrame([(1, long), (2, "word3 is here, WORD4"), (10, "line"), (3, None), (4, "..."), (5, long)],
                                  "item_id int, text string")
    docs = documents.unionByName(documents.limit(1).withColumn("text", F.lit(f"Before {long} after")))
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for r in items.collect():
        w = words((r.text or "").translate(LOWER), pattern)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i:i + 13])].add(str(r.item_id))
    seen = 0
    for r in decontaminate.benchmark_overlap(docs, items).collect():
        w, hit, found = words((r.text or "").translate(LOWER), pattern), set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        seen += bool(hit)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(w), len(hit), len(found), digest)
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(w))
    assert seen >= 4
    assert not decontaminate.benchmark_overlap(docs, items.limit(0)).where("contaminated").count()


def test_simhash_links_equal_brute_force(spark, monkeypatch):
    draw = random.Random(5)
    centre = draw.getrandbits(64)
    near = [centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for _ in range(300)]
    values = sorted({*near, *(draw.getrandbits(64) for _ in range(200))})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 4:
                root[find(i)] = find(j)
    monkeypatch.setattr(simhash, "BLOCK", 32)  # so that the large group is split
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "_f bigint"), 4)
    got = {r.node: r.root for r in connected_components(links).collect()}
    groups = defaultdict(set)
    for i, v in enumerate(signed):
        groups[find(i)].add(v)
    assert all(got.get(v, v) == min(g) for g in groups.values() for v in g)


def test_simhash_groups_of_odd_documents(documents):
    rows = {r.doc_id: r for r in simhash.simhash_groups(documents).collect()}
    assert [rows[i].component_id for i in range(5)] == [0, 0, 0, 3, 3]
    assert rows[0].fingerprint == "0" * 16 and len(rows) == documents.count()


def test_one_row_of_each_group_is_kept(spark):
    story, other = (" ".join(f"{w}{i} is here" for i in range(50)) for w in ("word", "item"))
    rows = [(2, story), (1, story), (1, story), (None, story), (None, other), (None, other), (3, "something else entirely")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([rows[1], rows[4], rows[6]])


def test_languages_are_learned_and_odd_texts_are_unknown(spark):
    # Made-up sentences of each language's most common words.
    common = {"en": "the and of that with this from have which they", "de": "der und die das mit nicht auch sich eine werden",
              "fr": "les des dans pour que une sur avec est pas", "es": "los las que una para con por como pero más"}
    draw = random.Random(1)
    rows = [(lang, " ".join(draw.choices(w.split(), k=12))) for lang, w in common.items() for _ in range(60)]
    trained = language.train_languages(spark.createDataFrame(rows, "lang string, text string"))
    test = [(lang, " ".join(draw.choices(w.split(), k=8))) for lang, w in common.items() for _ in range(20)]
    test += [("und", None), ("und", ""), ("und", "123 !?")]
    found = language.identify_languages(spark.createDataFrame(test, "lang string, text string"), trained).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    assert all(0 <= r.score <= 1 for r in found) and [r.lang_pred for r in found[-3:]] == ["und"] * 3


def test_languages_are_learned_from_different_texts(spark, monkeypatch):
    # Made-up texts: English ones have forty copies each, and there are more German ones than are wanted.
    rows = [("en", f"text number {'x' * i}") for i in range(30) for _ in range(40)] + [("de", f"ein Text {i}") for i in range(400)]
    seen = []
    monkeypatch.setattr(language.LanguageModel, "fit", lambda x, languages: seen.append((len(np.unique(x, axis=0)), Counter(languages))))
    language.train_languages(spark.createDataFrame(rows, "lang string, text string"), sample_rows=100)
    assert seen == [(80, {"en": 30, "de": 50})]


@pytest.mark.parametrize(("line", "free", "names"), [
    ("MIT OR GPL-3.0-only", True, {"mit", "gpl-3.0-only"}),
    ("MIT AND GPL-3.0-only */", False, {"mit", "gpl-3.0-only"}),
    ("GPL-2.0 WITH Classpath-exception-2.0 OR (MIT AND Apache-2.0)", True, {"gpl-2.0", "mit", "apache-2.0"}),
])
def test_licence_expressions(line, free, names):
    assert licenses.evaluate(licenses.postfix(line)) == (free, names)


def test_licence_notices(spark):
    texts = ["Under the MIT License. See the mit license!", "SPDX-License-Identifier: (MIT", "commit license", None,
             "CC BY-NC 4.0 SPDX-License-Identifier: Apache-2.0 OR MIT"]
    rows = licenses.license_scan(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows] == [
        (2, 2, 6, "mit"), (0, None, None, ""), (0, None, None, ""), (0, None, None, ""), (1, 0, 0, "cc-by")]
    assert rows[4].labels == "apache-2.0,cc-by,cc-by-nc,mit" and rows[4].free and rows[3].free is None


def test_pseudonyms_keep_formats_link_values_and_turn_back(spark):
    # Numbers, names and keys below are made up.
    texts = ["call +1 (366) 555-9807 4387513035237269 now", "card 4387 5130 3523 7269, 45.196.222.209 or 999.1.1.1",
             "born 1984-02-29 or 31/12/1999, not 2020-13-45", "no 4387513035237268", None, "", "plain text"]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "i int, text string, n_replaced int")
    hidden = pseudonyms.pseudonymize(docs, "key").orderBy("i")
    rows = hidden.collect()
    assert [r.n_replaced for r in rows] == [2, 2, 2, 0, 0, 0, 0] and [r.text for r in rows[3:]] == texts[3:]
    assert re.sub(r"\d", "9", rows[0].text) == re.sub(r"\d", "9", texts[0]) and "555-9807" not in rows[0].text
    assert rows[0].text.split()[-2] == "".join(rows[1].text.split(",")[0].split()[1:])
    assert [r.text for r in pseudonyms.pseudonymize(hidden, "key", inverse=True).orderBy("i").collect()] == texts
    mail = spark.createDataFrame([("ask a.b@mail.example.com, please",)], "text string")
    assert re.fullmatch(r"ask \w+@\w+\.com, please", pseudonyms.pseudonymize(mail, "key").first().text)


def test_main_text_of_pages_with_a_shared_template(spark):
    # Made-up pages: the menu has no telling name and is only known by being the same everywhere.
    page = ('<html><body><div class="x1">Home Contact</div><div class="x2"><h1>Title {0}</h1><p>First &amp; {0}<br>part<p>Second '
            '<b>{0}</b></div><aside>Ad {0}</aside><div class="comments"><p>I like {0}</div><script>var a="<p>";</script></body>')
    rows = [(f"http://a.example/{i}", page.format(i)) for i in range(8)] + [(None, None), ("x", ""), ("x", "only &lt;text")]
    got = [r.text for r in wrappers.extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()]
    assert sorted(got) == sorted([f"Title {i}\nFirst & {i} part\nSecond {i}" for i in range(8)] + ["", "", "only <text"])


@pytest.mark.parametrize(("values", "wrong"), [
    (["123-45-6789", "665-01-0001", "667-99-9999", "899-10-4321"], ["000-12-3456", "666-12-3456", "912-34-5678", "123-00-4567"]),
    (["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "BE68 5390 0754 7034", "PL61109010140000071219812874"],
     ["DE88 3704 0044 0532 0130 00"]),
    (["3782 822463 10005", "3714-496353-98431"], ["3782 822463 10006"]),
    (["555.123.4567"], ["555.123.45678"]),
    (["12/31/1980", "02.29.2000", "01/13/1900", "12/31/2099"], ["02/30/1980", "13/13/1980"]),
])
def test_pseudonyms_of_personal_numbers(spark, values, wrong):
    # Made-up numbers, and examples from the descriptions of their formats.
    rows = [(i, f"is {v} PLEASE note") for i, v in enumerate(values + wrong)]
    hidden = pseudonyms.pseudonymize(spark.createDataFrame(rows, "i int, text string"), "key")
    got = [r.text for r in hidden.orderBy("i").collect()]
    for (i, old), new in zip(rows, got, strict=True):
        assert (new != old) == (i < len(values)) and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", old)
    assert [(r.i, r.text) for r in pseudonyms.pseudonymize(hidden, "key", inverse=True).orderBy("i").collect()] == rows
    again = pseudonyms.pseudonymize(hidden.select("i", "text"), "other key").where("n_replaced = 1")
    assert again.count() == len(values)  # pseudonyms are valid themselves


def page_texts(spark, pages):
    rows = [(i, "http://a.example/", p) for i, p in enumerate(pages)]
    table = spark.createDataFrame(rows, "i int, url string, html string")
    return [r.text for r in wrappers.extract_main_text(table).orderBy("i").collect()]


def test_texts_that_differ_are_no_template(spark):
    # Made-up pages: eight share an outline with a heading of its own, twelve have an outline each.
    pages = [f"<h1>Title {i}</h1><h2>Part {i}</h2><p>Text {i}</p>" for i in range(8)]
    pages += [f"<h1>Title {i}</h1><p>Text {i}</p>" + f"<div class='{'x' * i}'></div>" for i in range(8, 20)]
    assert page_texts(spark, pages) == [re.sub(r"\n+", "\n", re.sub("<[^>]*>", "\n", p)).strip() for p in pages]


def test_copies_of_a_page_are_no_template(spark):
    # Made-up pages: the only table stands in copies of one article, which differ in an advert.
    pages = [f"<p>Text {i}</p>" for i in range(8)]
    pages += [f"<p>Prices</p><table><tr><td>Bread 2</table><aside>Ad {i}</aside>" for i in range(5)]
    assert page_texts(spark, pages)[8:] == ["Prices\nBread 2"] * 5


def test_templates_are_learned_across_names_of_single_pages(spark):
    # Made-up pages: every page has names of its own, so no two outlines are equal.
    name = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    pages = [f'<body id="on-{name(i)}"><div id="x">Home Contact</div><div id="y"><section id="post-{i}"><p>Text {i}</p>'
             f'<div class="k-{i}">Read on</div></section></div></body>' for i in range(12)]
    assert page_texts(spark, pages) == [f"Text {i}" for i in range(12)]


def test_templates_are_learned_from_long_outlines_and_many_layouts(spark):
    # Made-up pages: twelve layouts with long lists of classes, and a notice that stands on one page of each of them.
    long = " ".join(f"style{chr(97 + i % 26)}{'z' * (i // 26)}" for i in range(600))
    pages = [f'<div class="x1">Home Contact</div><div class="{long}"><p>Text {i}</p></div>' + "<section>" * (i + 1) + f"<p>More {i}</p>"
             for i in range(12)]
    assert page_texts(spark, pages) == [f"Text {i}\nMore {i}" for i in range(12)]


def test_templates_are_learned_from_pages_whose_names_say_nothing(spark, monkeypatch):
    # Made-up pages without a single class or id: the second div stands on every other page only, the last one varies in place.
    pages = [f"<div>Home Contact</div>{'<div><div>Sale today</div></div>' * (i % 2)}<div><h1>Title {i}</h1>{f'<p>Text {i}</p>' * (i % 5 + 1)}"
             "<p>Read on</p></div><div>All rights reserved</div>" for i in range(20)]
    want = ["\n".join([f"Title {i}"] + [f"Text {i}"] * (i % 5 + 1)) for i in range(20)]
    assert page_texts(spark, pages) == want
    monkeypatch.setattr(wrappers, "MERGED_AT_ONCE", 2)  # the same in several rounds
    assert page_texts(spark, pages) == want
    monkeypatch.setattr(wrappers, "MIN_PAGES", 100)  # without templates everything stays
    assert page_texts(spark, pages)[0] == "Home Contact\nTitle 0\nText 0\nRead on\nAll rights reserved"


def test_pages_of_any_depth_are_read(spark):
    # Made-up page: 3,000 open elements inside each other.
    assert page_texts(spark, ["<div>" * 3000 + "deep"] * 2 + [""]) == ["deep", "deep", ""]


def test_tree_matching_equals_brute_force():
    rng = random.Random(5)

    def tree(depth):
        return [rng.choice("ab"), rng.randrange(2), [tree(depth - 1) for _ in range(rng.randrange(4))] if depth else []]

    def best(a, b):
        """Try every choice of children that keeps their order."""
        if a[0] != b[0]:
            return 0
        return 1 + (a[1] == b[1]) + max(
            sum(map(best, xs, ys)) for n in range(min(len(a[2]), len(b[2])) + 1)
            for xs in itertools.combinations(a[2], n) for ys in itertools.combinations(b[2], n))

    for _ in range(300):
        a, b = ["a", 0, tree(2)[2]], ["a", 0, tree(2)[2]]
        score, _pairs = alignment.match(a, b)
        assert score == best(a, b)
        both = alignment.merge(a, b)
        nodes = list(alignment.preorder(both))
        matched = sum(p is not None for p in alignment.places(a, b))
        assert len(nodes) == len(list(alignment.preorder(a))) + len(list(alignment.preorder(b))) - matched


def test_all_parts_of_an_article_are_kept(spark):
    # Made-up page.
    page = ('<body class="has-sidebar"><div class="main-menu">Home</div><div class="post-title">Title</div><div class="content">Short</div>'
            '<div class="x">Other</div><div class="content">The longer part<figure><table><tr><td>1</table><figcaption>Caption</figcaption>'
            '</figure></div><div class="post-comments">Nice</div></body>')
    assert page_texts(spark, [page]) == ["Title\nShort\nThe longer part\n1\nCaption"]


def test_edits_are_counted_like_new_texts(model, monkeypatch):
    monkeypatch.setattr(edits, "LEAF", 8)
    encoder, draw = TextEncoder(model), random.Random(3)
    parts = ["a", "bc", " ", "  ", "\n", " the", "é", "'s", "!", " 2", "\xa0", "\x1c", " can't"]
    for _ in range(600):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 60)))
        tree = edits.SegmentTree([(len(p), len(encoder.encode(p))) for p in edits.cut_leaves(text)])
        for _ in range(4):
            start, removed = draw.randint(0, len(text)), draw.choice([0, 1, 5, 30])
            new = "".join(draw.choice(parts) for _ in range(draw.randint(0, 5)))
            expected = text[:start] + new + text[start + removed:]
            text, _ = edits.apply_edit(text, tree, encoder, start, removed, new)
            assert text == expected and tree.sums[1].tolist() == [len(text), len(encoder.encode(text))]


def test_recount_of_a_table(documents, model):
    change = F.array(F.struct(F.lit(3).alias("start"), F.lit(2).alias("removed"), F.lit(" new").alias("inserted")))
    changed = edits.recount(edits.build_trees(documents.withColumn("edits", F.when(F.col("doc_id") > 4, change)), model), model)
    encoder = TextEncoder(model)
    assert all(r.n_tokens == len(encoder.encode(r.text)) for r in changed.collect())


def test_scores_equal_plain_word_counts(documents, model, monkeypatch):
    monkeypatch.setattr(scoring, "HEAD_WORDS", 5)  # so that most words are joined
    training = documents.where("doc_id % 2 = 0")
    counts, texts = Counter(), 0
    for r in training.collect():
        counts.update(words((r.text or "").translate(LOWER)))
        texts += 1
    total = sum(counts.values()) + texts
    for r in scoring.text_scores(documents.withColumn("body", F.col("text")), training, model).collect():
        w = words((r.body or "").translate(LOWER))
        expected = sum(math.log10((c + 1) / (total + len(counts) + 2)) for c in [texts, *(counts[x] for x in w)])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w) + 1, sum(x in counts for x in w) + 1, total)
        assert math.isclose(r.base_score, expected, rel_tol=1e-9) and r.score < 0


def test_words_of_texts_are_encoded_together(model, monkeypatch):
    """In one call, and yet as if each were alone."""
    monkeypatch.setattr(scoring, "SPLIT", 300)
    draw = random.Random(5)
    # Made-up texts of letters, signs and many kinds of white space.
    texts = ["".join(draw.choices("abcABCÉßИ中7'." * 4 + "\u00a0\u3000\x1c\x85 \t\n\v\f\r", k=draw.randrange(60))) for _ in range(400)]
    subwords = scoring.Subwords(model, {i: 50_000 // (i + 1) for i in range(50_000)}, 9)
    alone, done = subwords.encoder.encoding.encode_ordinary, 0
    for n, found, text in scoring.split_words(pa.array(texts)):
        expected = [(i, w) for i, t in enumerate(texts[done:done + n]) for w in words(t.translate(LOWER))]
        assert list(zip(text, found.to_pylist())) == expected
        spelled, ids = scoring.Words(subwords, found.to_pylist()), [alone(" " + w) for _, w in expected]
        assert spelled.sizes.tolist() == [1, *map(len, ids)]
        assert spelled.classes.tolist() == subwords.classes[[subwords.end, *(i for x in ids for i in x)]].tolist()
        assert np.allclose(spelled.within[1:], [subwords.within[x].sum() for x in ids])
        done += n
    assert done == len(texts)
    calls = []
    encode = subwords.encoder.encode
    encoder = SimpleNamespace(encode=lambda t: calls.append(t) or encode(t))
    monkeypatch.setattr(subwords, "encoder", encoder)
    assert len(scoring.Words(subwords, ["one", "two\u00a0", "three"] * 100).sizes) == 301 and len(calls) == 1


def test_frequent_words_stay_within_their_bound(spark):
    counts = spark.range(5000).selectExpr("concat('w', id) word", "5000 div (id + 1) n")
    for most in (0, 1, 3, 400, 10_000):
        found = scoring.frequent_words(counts, most)
        assert most / 2 - 1 < len(found) <= most or most == 10_000 and len(found) == 5000
        assert sorted(found.values(), reverse=True) == [5000 // (i + 1) for i in range(len(found))]


def test_scores_with_splits_without_text(spark, documents, model):
    few = documents.where("doc_id = 3").union(documents.where("doc_id < 2")).repartition(7)
    assert len(scoring.text_scores(few, few.where("text is null"), model).collect()) == 3


def test_attention_learns_from_all_positions(spark, model):
    # Made-up texts: 40 equal words, then two words in turn, which only those who read on can learn.
    text = " ".join(["one"] * 40 + ["left", "right"] * 491 + ["left"])
    training = spark.range(120).coalesce(1).select(F.lit(text).alias("text"))
    docs = spark.createDataFrame([("turns", "left right " * 16), ("pairs", "left left right right " * 8)], "id string, text string")
    scores = {r.id: r.score for r in scoring.text_scores(docs, training, model).collect()}
    assert scores["turns"] > scores["pairs"] + 3


def test_scores_learn_alike_from_own_rows(documents, model):
    docs = documents.withColumn("even", F.col("doc_id") % 2 == 0)
    a, b = (sorted(map(tuple, scoring.text_scores(docs, t, model).drop("score").collect()), key=str)
            for t in (F.col("even"), docs.where("even")))
    assert a == b


def test_attention_gradient_and_single_scoring():
    from loadsentry.llm.attention import Attention, windows_of

    draw = np.random.default_rng(0)
    net = Attention(np.full(6, 1 / 6), width=4)
    windows = windows_of(draw.integers(0, 6, 40), 6)
    assert (windows[:, 32:] < 6).sum() == 40 and np.count_nonzero(net.log_chances(windows)) == 40
    flat, step = net.flat(), net.gradient(windows[:, :32], windows[:, 32:])
    loss = lambda f: -net.load(f).log_chances(windows).sum() / 40
    for i in draw.choice(len(flat), 40, replace=False):
        shift = np.zeros_like(flat)
        shift[i] = 1e-2
        assert math.isclose((loss(flat + shift) - loss(flat - shift)) / 2e-2, step[i], abs_tol=2e-3)
