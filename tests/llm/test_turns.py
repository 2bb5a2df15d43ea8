"""Repair of conversations against a plain search that carries whole audits along."""

import random
import re
from hashlib import sha256

import pytest

from loadsentry.llm import turns

# After no turn, a user's or an assistant's may follow; both are an R in the audit, so letters alone do not lead the way.
EITHER_FIRST = (({"s": 1, "u": 2, "a": 3}, {"u": 2, "a": 3}, {"a": 4}, {"u": 4}, {"u": 2, "a": 3}), (0, 4))


def plain_audit(codes, moves):
    """(cost, audit) of the best edits, by comparing whole audits."""
    never = (turns.NEVER, "")

    def settle(best):
        for _ in range(moves.states):
            for q, cost, to, letter in moves.inserts:
                best[q] = min(best[q], (cost + best[to][0], letter + best[to][1]))
        return best

    after = settle([(0, "") if q in moves.ends else never for q in range(moves.states)])
    for code in reversed(codes):
        here = [never] * moves.states
        for q, cost, to, letter in moves.rows[code]:
            here[q] = min(here[q], (cost + after[to][0], letter + after[to][1]))
        after = settle(here)
    return after[0]


@pytest.mark.parametrize("grammar", [(turns.FOLLOWING, turns.ENDS), EITHER_FIRST])
@pytest.mark.parametrize("ranked_rows", [1, 3, 4096])
def test_least_audit_equals_plain_search(grammar, ranked_rows, monkeypatch):
    monkeypatch.setattr(turns, "RANKED_ROWS", ranked_rows)
    moves, draw = turns.Moves(*grammar), random.Random(5)
    for size in [0, 1, 2, 3, 4, 5, 8, 13] * 25 + [150]:
        codes = bytes(draw.choice([0, 1, 1, 2, 2, 3, draw.randrange(16)]) for _ in range(size))
        assert turns.least_audit(codes, moves) == plain_audit(codes, moves)[1], codes


def plain_report(rows):
    """The report of one conversation, given as (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    seen, codes, counts = set(), [], [0, 0, 0, 0]
    for _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = 1 if not solid else 2 if (role, text) in seen else 3 if solid[-1] not in ".!?" else 0
        seen.add((role, text))
        counts[fault] += 1
        codes.append(fault * 4 + "sua".find(role[:1] or "?") % 4)
    cost, audit = plain_audit(codes, turns.Moves())
    lines, at, said = [], 0, ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else rows[at][1:]
        at += edit != "I"
        if edit != "D":
            role = role if edit == "K" else "assistant" if said == "u" else "user"
            said = role[0]
            lines.append(f"{role}:{text}")
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *counts[1:], illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_reports_equal_plain_ones(spark, odd_dir, batch_rows):
    # Made-up turns: nulls, ties, repeats, a strange role, and a conversation much longer than a batch.
    invented = [("a1", None, None, None), ("a1", 3, "user", "Hi."), ("a1", 3, "user", "Hi."), ("a1", 3, "system", "Be kind."),
                ("a1", 7, "tool", "42"), ("a2", 1, "assistant", " \n"), ("a3", 2, "", "x."), (None, 1, "user", "Nobody's."),
                *(("a4", i // 2, "user" if i % 3 else "assistant", f"Line {i % 50}{'.' * (i % 7 > 0)}\n") for i in range(700))]
    stored = spark.read.parquet(f"{odd_dir}/conversations.parquet").selectExpr("cast(conv_id as string)", "turn", "role", "text")
    rows = stored.unionByName(spark.createDataFrame(invented, stored.schema))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = turns.conversation_reports(turns.repair_conversations(rows.selectExpr("*", "1 as edit", "2 as id"))).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    groups = {}
    for key, *turn in rows.where("conv_id is not null").collect():
        groups.setdefault(key, []).append(tuple(turn))
    assert sorted(map(tuple, found)) == sorted((key, *plain_report(g)) for key, g in groups.items())
    assert turns.repair_conversations(rows.limit(0)).count() == 0
