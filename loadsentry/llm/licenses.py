"""Licence notices and identifier tags in documents.

An Aho-Corasick automaton finds all notice phrases of a text in one pass.
Identifier tags carry a licence expression, such as ``(MIT OR Apache-2.0) AND
BSD-3-Clause``, which is parsed by precedence (``with`` binds closest, then
``and``, then ``or``) and evaluated against the licences that allow free reuse.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that count as places of a notice, and the label of each.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further phrases that only add labels.
HINTS = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit-text",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
TAG_LINE = re.compile(r"spdx-license-identifier[ \t]*:[ \t]*([^\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# Labels and lower-case identifiers (without version) of licences that allow reuse and ask for no more than credit.
FREE = {"mit", "mit-text", "apache", "bsd", "cc-by", "cc0", "isc", "zlib", "unlicense", "0bsd", "bsl", "python"}
# White space for every ASCII character but letters and digits; A-Z in lower case.
FOLD = bytes((i + 32 if 65 <= i < 91 else i if i > 127 or chr(i).isalnum() else 32) for i in range(256))
RESULT = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
          "score double, expressions array<string>, free boolean")


def postfix(line: str) -> list[str] | None:
    """The licence expression at the start of ``line`` in postfix order; None if there is no whole one."""
    out: list[str] = []
    waiting: list[str] = []
    operand = True
    for token in TOKEN.findall(line):
        word = token.lower()
        if operand and token == "(":
            waiting.append(token)
        elif operand and token != ")" and word not in PRECEDENCE:
            out.append(token)
            operand = False
        elif not operand and token == ")" and "(" in waiting:
            while (op := waiting.pop()) != "(":
                out.append(op)
        elif not operand and word in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand = True
        else:
            break  # what follows the expression, such as the end of a comment
    return None if operand or "(" in waiting else out + waiting[::-1]


def is_free(name: str) -> bool:
    return name in FREE or re.split(r"-\d", name)[0] in FREE


def evaluate(expression: list[str]) -> tuple[bool, set[str]]:
    """Whether the postfix ``expression`` can be met with free licences alone, and its licences in lower case."""
    stack: list[bool] = []
    names: set[str] = set()
    pending: list[str] = []  # the operands as written, to tell exceptions from licences
    for token in expression:
        if token not in PRECEDENCE:
            pending.append(token.lower())
            stack.append(is_free(token.lower()))
            names.add(token.lower())
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":  # an exception widens a licence and is none itself
            names.discard(pending[-1])
            stack.append(left)
        else:
            stack.append(left or right if token == "or" else left and right)
    return stack[0], names


class Scanner:
    """Finds notices and tags in one text; built once per task."""

    def __init__(self) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for phrase, label in (NOTICES | HINTS | {TAG: ""}).items():
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, label, phrase in NOTICES))
        self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple:
        words = text.translate(FOLD).split()
        # One character per byte, each word between single spaces.
        line = (b" " + b" ".join(words) + b" ").decode("latin-1")
        base: list[int] = []
        base_labels, labels, expressions, free = set(), set(), [], []
        at = place = 0
        tagged = False
        for end, (length, label, is_base) in self.automaton.iter(line):
            if not label:
                tagged = True
                continue
            labels.add(label)
            if is_base:
                begin = end - length + 1
                place += line.count(" ", at, begin) if begin >= at else -line.count(" ", begin, at)
                at = begin
                base.append(place)
                base_labels.add(label)
        for found in TAG_LINE.findall(text.decode("utf-8", "replace")) if tagged else ():
            if parsed := postfix(found):
                allowed, names = evaluate(parsed)
                labels |= names
                free.append(allowed)
                expressions.append(" ".join(parsed))
        free += [is_free(x) for x in labels] if labels and not expressions else []
        score = 1.0 if expressions else 1 - 0.5 ** (len(labels) + len(base)) if labels else 0.0
        return (len(words), len(base), min(base, default=None), max(base, default=None), ",".join(sorted(base_labels)),
                ",".join(sorted(labels)), score, expressions, all(free) if free else None)


def license_scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what each text says about its licence.

    ``n_words``; ``n_base``, the places of :data:`NOTICES`, and the first and
    last word index where one starts; ``base_labels`` and ``labels`` (sorted,
    comma-joined); ``score``, how sure it is that the text states a licence;
    ``expressions`` of its tags in postfix order; ``free``: whether everything
    found allows reuse, null if nothing was found. Null text is empty. Columns
    of ``docs`` with these names are replaced.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = Scanner()
        names = [c.split()[0] for c in RESULT.split(", ")]
        for batch in batches:
            found = pd.DataFrame([scanner.scan(t) for t in batch], columns=names)
            yield found.astype({"first_word": "Int64", "last_word": "Int64", "free": "boolean"})

    names = [c.split()[0] for c in RESULT.split(", ")]
    scan = F.pandas_udf(run, RESULT)
    return docs.drop(*names).withColumn(
        "_l", scan(F.coalesce(F.col(text), F.lit("")).cast("binary"))).select("*", "_l.*").drop("_l")
