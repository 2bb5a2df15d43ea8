"""Main text of web pages by wrapper induction.

Pages of one host come from the same few templates. Their trees are aligned by
simple tree matching and merged into one tree of the host, whose nodes are the
slots of its pages. A slot whose text is the same on most pages is template; a
slot whose text varies is content. What remains is judged by its place (not in
menus, headers, footers, sidebars, notices, adverts, forms or comments).

Every page takes part, and copies of a page count once. Spark first reduces each
host to its different outlines, then merges these in groups of bounded size, round
by round, so no task ever holds a whole host.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsentry.llm.alignment import Tree, merge, places
from loadsentry.llm.dom import Node, parse

# Elements that hold the whole page, whatever their roles say.
PAGE_TAGS = {"#", "html", "body"}
# Elements and role words that never hold the article.
BOILERPLATE_TAGS = set("nav header footer aside form button dialog menu head".split())
BOILERPLATE = re.compile(
    r"\b(?:nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|sidebar|side|aside|widget|ads?|advert\w*|banner|"
    r"promo\w*|sponsor\w*|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|signup|login|form|search|share|"
    r"social|related|recommended|comments?|replies|reply|respond|discussion|disqus|tags?|meta|byline|pagination|pager|"
    r"copyright|legal|skip|toolbar|contentinfo|complementary)\b")
ARTICLE = re.compile(r"^(?:article|main)\b|\b(?:article|post|entry|story|content|main)(?:[-_]?(?:body|content|text))?\b")
# Roles named after the article that are not part of it, such as post-comments or main-menu.
BESIDE_ARTICLE = re.compile(
    r"(?<![\w-])(?:main[-_]header|(?:article|post|entry|story|content|main)s?[-_](?:nav|navbar|navigation|menu|breadcrumbs?|footer|"
    r"sidebar|aside|widget|ads?|banner|promo|newsletter|share|social|related|recommended|comments?|replies|respond|tags?|"
    r"meta|byline|pagination|pager))(?![\w-])")
# A slot is template if this share of the host's pages that have it has the same text there.
SAME_SHARE = 0.6
# Different pages that a slot, and a text in it, must have to be template.
MIN_PAGES = 4
# Nodes below this depth belong to the slot of the node above them.
MAX_DEPTH = 50
# Where an element has children of more kinds than this, their tags alone tell them apart.
MAX_KINDS = 50
# Outlines that one task merges at a time.
MERGED_AT_ONCE = 100
# Templates of at most this many characters are sent to every executor; larger ones are joined by a shuffle.
BROADCAST_CHARS = 32_000_000


def is_boilerplate(node: Node) -> bool:
    if node.tag in BOILERPLATE_TAGS:
        return True
    if node.tag in PAGE_TAGS or " " not in node.label:
        return False
    if ARTICLE.search(node.label):
        return bool(BESIDE_ARTICLE.search(node.label))
    return bool(BOILERPLATE.search(node.label.split(" ", 1)[1]))


def signed_hash(text: str) -> int:
    import xxhash

    value = xxhash.xxh64_intdigest(text.encode())
    return value - (1 << 64) if value >> 63 else value


def outline(root: Node) -> tuple[Tree, list[list[Node]]]:
    """The page's tree without boilerplate, and the nodes behind each node of it, in preorder.

    Of siblings of one kind the first and the last stand for themselves and all
    between them are one node, so lists of any length look alike.
    """
    import xxhash

    held: list[list[Node]] = []

    def grow(tag: str, role: str, nodes: list[Node], depth: int) -> Tree:
        held.append(nodes)
        children = [c for node in nodes for c in node.children if not is_boilerplate(c)]
        if depth == MAX_DEPTH:
            while children:
                nodes += children
                children = [c for node in children for c in node.children if not is_boilerplate(c)]
        kinds = {c.tag if c.tag in PAGE_TAGS else c.kind for c in children}
        alike: dict[str, list[int]] = {}
        for i, child in enumerate(children):
            alike.setdefault(child.tag if child.tag in PAGE_TAGS or len(kinds) > MAX_KINDS else child.kind, []).append(i)
        parts = []
        for kind, at in alike.items():
            parts += [(run[0], f"{kind} {place}", run) for place, run in enumerate((at[:1], at[1:-1], at[1:][-1:])) if run]
        return [tag, xxhash.xxh32_intdigest(role), [
            grow(children[i].tag, name, [children[k] for k in run], depth + 1) for i, name, run in sorted(parts)]]

    return grow(root.tag, "", [root], 0), held


def slot_text(nodes: list[Node], blocks: list[str]) -> int:
    """The nodes' own text, hashed; 0 if they have none."""
    own = [blocks[b] for node in nodes for b in node.blocks]
    return signed_hash("\n".join(own)) if own else 0


def article(root: Node, blocks: list[str], fixed: set[int] = frozenset()) -> str:
    """What the page's article elements hold, or the whole page if it marks none, without boilerplate.

    ``fixed`` holds the ids of nodes whose own text is template.
    """
    marked: list[int] = []
    others: list[int] = []
    stack = [(root, False)]
    while stack:
        node, inside = stack.pop()
        if is_boilerplate(node):
            continue
        inside = inside or node.tag not in PAGE_TAGS and bool(ARTICLE.search(node.label))
        if id(node) not in fixed:
            (marked if inside else others).extend(node.blocks)
        stack += [(child, inside) for child in node.children]
    return "\n".join(blocks[b] for b in sorted(marked or others))


class Wrapper:
    """The merged tree of one host and, by slot, the texts that are template there."""

    def __init__(self, tree: str, template: str = "{}") -> None:
        self.tree = json.loads(tree)
        self.template = {int(slot): set(texts) for slot, texts in json.loads(template).items()}
        self.known: dict[str, list[int | None]] = {}

    def slots(self, page: str) -> list[int | None]:
        """The slot of each node of an outline; pages of one template are aligned once."""
        if page not in self.known:
            if len(self.known) >= 1000:
                self.known.clear()
            self.known[page] = places(self.tree, json.loads(page))
        return self.known[page]

    def main_text(self, root: Node, blocks: list[str]) -> str:
        tree, held = outline(root)
        fixed = {id(node) for slot, nodes in zip(self.slots(json.dumps(tree)), held, strict=True)
                 if slot in self.template and slot_text(nodes, blocks) in self.template[slot] for node in nodes}
        return article(root, blocks, fixed)


def host_of(url: str) -> F.Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))


def read_outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for host, html in zip(batch["host"], batch["html"], strict=True):
            root, blocks = parse(html)
            tree, held = outline(root)
            page = signed_hash(article(root, blocks))  # copies may differ in their adverts
            rows.append((host, page, json.dumps(tree), [slot_text(nodes, blocks) for nodes in held]))
        yield pd.DataFrame(rows, columns=["host", "page", "tree", "texts"])


def merge_group(group: pd.DataFrame) -> pd.DataFrame:
    first, *others = map(json.loads, sorted(group["tree"]))
    for tree in others:
        first = merge(first, tree)
    return pd.DataFrame({"host": group["host"].iloc[:1], "tree": [json.dumps(first)]})


def merge_outlines(outlines: DataFrame) -> DataFrame:
    """One tree for each ``host`` of the different outlines in ``tree``, merged in groups until one is left."""
    while True:
        sizes = outlines.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
        if sizes.where("n > 1").isEmpty():
            return outlines
        groups = F.ceil(F.col("n") / MERGED_AT_ONCE)
        outlines = outlines.join(sizes, "host").withColumn("part", F.pmod(F.xxhash64("tree"), groups)).groupBy(
            "host", "part").applyInPandas(merge_group, "host bigint, tree string").checkpoint()


def side_of_bounded_size(df: DataFrame, *texts: str) -> DataFrame:
    """Mark a written table for broadcasting if its text columns are short enough in all; else leave the join to Spark."""
    chars = df.agg(F.sum(sum(F.length(t) for t in texts))).first()[0] or 0
    return F.broadcast(df) if chars <= BROADCAST_CHARS else df


def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    wrappers: dict[int, Wrapper] = {}
    for batch in batches:
        wrappers = {h: wrappers.get(h) or Wrapper(t) for h, t in dict(zip(batch["host"], batch["merged"], strict=True)).items()}
        rows = {(host, page, slot, text)
                for host, page, tree, texts in zip(batch["host"], batch["page"], batch["tree"], batch["texts"], strict=True)
                for slot, text in zip(wrappers[host].slots(tree), texts.tolist(), strict=True)
                if slot is not None and text}
        yield pd.DataFrame(list(rows), columns=["host", "page", "slot", "text"], dtype="int64")


def induce_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``host``, hashed, its merged ``tree``, and its ``template``: JSON of the fixed texts of each slot, hashed.

    Hosts without template text are left out.
    """
    read = pages.select(F.xxhash64(host_of(url)).alias("host"), F.coalesce(F.col(html), F.lit("")).alias("html")).mapInPandas(
        read_outlines, "host bigint, page bigint, tree string, texts array<bigint>").checkpoint()
    trees = merge_outlines(read.select("host", "tree").distinct().checkpoint())
    nodes = read.join(side_of_bounded_size(trees.withColumnRenamed("tree", "merged"), "merged"), "host").mapInPandas(
        align, "host bigint, page bigint, slot bigint, text bigint")
    once = nodes.groupBy("host", "page", "slot").agg(F.min("text").alias("text"))
    texts = once.groupBy("host", "slot", "text").agg(F.count(F.lit(1)).alias("n"))
    slots = texts.groupBy("host", "slot").agg(
        F.sum("n").alias("pages"), F.max("n").alias("same"),
        F.collect_list(F.when(F.col("n") >= MIN_PAGES, F.col("text"))).alias("shared")).where(F.col("pages") >= MIN_PAGES)
    fixed = F.col("same") >= SAME_SHARE * F.col("pages")
    # Where nothing varies, nothing tells template from content.
    templates = slots.groupBy("host").agg(F.max(~fixed).alias("varies"), F.to_json(F.map_from_entries(F.collect_list(F.when(
        fixed & (F.size("shared") > 0), F.struct(F.col("slot").cast("string"), "shared"))))).alias("template"))
    return templates.where("varies and template != '{}'").join(trees, "host").select("host", "tree", "template")


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``, the main text of each page, and ``n_chars``.

    Blocks are joined by line feeds. Null or empty html gives an empty text;
    pages without a host are aligned with each other. Columns of ``pages``
    named ``out`` or ``n_chars`` are replaced. The session needs a checkpoint
    folder.
    """
    rules = induce_templates(pages, url, html).select(
        F.col("host").alias("_h"), F.col("tree").alias("_tree"), F.col("template").alias("_template")).checkpoint()
    joined = pages.drop(out, "n_chars").withColumn("_host", F.xxhash64(host_of(url))).join(
        side_of_bounded_size(rules, "_tree", "_template"), F.col("_host") == F.col("_h"), "left")

    def run(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        wrappers: dict[tuple[str, str], Wrapper] = {}
        for texts, trees, templates in batches:
            rules = [None if tree is None else (tree, template) for tree, template in zip(trees, templates, strict=True)]
            wrappers = {rule: wrappers.get(rule) or Wrapper(*rule) for rule in set(rules) - {None}}
            yield pd.Series([wrappers[rule].main_text(*parse(text)) if rule else article(*parse(text))
                             for text, rule in zip(texts, rules, strict=True)], dtype=object)

    main = F.pandas_udf(run, "string")
    return joined.withColumn(out, main(F.coalesce(F.col(html), F.lit("")), F.col("_tree"), F.col("_template"))).withColumn(
        "n_chars", F.length(out).cast("bigint")).drop("_host", "_h", "_tree", "_template")
