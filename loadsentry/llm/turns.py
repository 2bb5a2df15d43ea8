"""Repair of conversations whose turns are missing, repeated, cut off or under the wrong role.

A sound conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn. Each row can be kept, given another role or deleted, and
empty turns can be inserted; the cheapest edits win. Among equally cheap ones
the audit decides: the edits' initials in order, of which the least in ASCII order
is taken.

Rows reach the tasks sorted by conversation, as a stream. A task holds one byte and
a hash for each row of the conversation that it reads, never its texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsentry.llm.text import BLANKS

# What a conversation may look like after each kind of turn: from none yet, system, user and
# assistant, the initials that may follow and the kind that each leads to. It may end after ENDS.
FOLLOWING = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
# Roles that a row can be given, or that an inserted turn can have.
GIVEN = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
FAULTS = ("", "blank", "duplicate", "truncated")
NEVER = 1 << 40
# Rows of a conversation whose paths are ranked together.
RANKED_ROWS = 4096


class Moves:
    """All edits of a row, by its code: the cost, what it leads to, and the edit's initial."""

    def __init__(self, following=FOLLOWING, ends=ENDS):
        self.states, self.ends = len(following), ends
        self.inserts = [(q, INSERT, to, "I") for q, f in enumerate(following) for r, to in f.items() if r in GIVEN]
        self.rows = []
        for code in range(4 * len(FAULTS)):
            initial, fault = "sua?"[code % 4], FAULTS[code // 4]
            extra, moves = CUT_OFF * (fault == "truncated"), [(q, DELETE, q, "D") for q in range(self.states)]
            if fault in ("", "truncated"):
                for q, f in enumerate(following):
                    moves += [(q, extra, to, "K") for r, to in f.items() if r == initial]
                    moves += [(q, extra + REROLE, to, "R") for r, to in f.items() if r in GIVEN]
            self.rows.append(moves)

    def settle(self, costs: list[int]) -> list[int]:
        """The least costs when turns may be inserted first."""
        for _ in range(self.states):
            for q, cost, to, _ in self.inserts:
                costs[q] = min(costs[q], cost + costs[to])
        return costs


def least_audit(codes: bytes, moves: Moves) -> str:
    """The audit of the cheapest edits of a conversation, whose rows are given by their codes.

    Goes through blocks of rows, from the last to the first: a dynamic program
    finds the cost of what follows each row, then :func:`rank_block` the path.
    """
    states, n, blocks = moves.states, len(codes), []
    after, ranks = moves.settle([0 if q in moves.ends else NEVER for q in range(states)]), np.zeros(states, np.int64)
    for start in range(n - n % RANKED_ROWS, -1, -RANKED_ROWS):
        block = codes[start:start + RANKED_ROWS]
        costs = [after]
        for code in reversed(block):
            here = [NEVER] * states
            for q, cost, to, _ in moves.rows[code]:
                here[q] = min(here[q], cost + after[to])
            after = moves.settle(here)
            costs.append(after)
        ranks, steps, letters = rank_block(block, np.array(costs[::-1]), ranks, start + len(block) == n, moves)
        blocks.append((steps, letters))
    audit, state = [], 0
    for steps, letters in reversed(blocks):
        path = lay_out(np.arange(len(steps)) + steps, state)
        audit.append(letters[path[:-1]].tobytes().decode())
        state = int(path[-1]) % states
    return "".join(audit)


def rank_block(block: bytes, costs: np.ndarray, ranks: np.ndarray, is_last: bool, moves: Moves):
    """Rank the nodes of a block by the least audit that leads on from each, and choose each node's best arc.

    A node is a row and the kind of turn before it; its arcs are the edits on a
    cheapest path. Audits of equal letters have used up equally many rows, so that
    those of one node end in the same row, perhaps after different kinds of turns.
    First nodes are ranked by one letter, then by 2, 4, 8 and so on: the rank for
    twice the length joins a node's own rank with the least one where its
    audit ends. ``ranks`` are those of the nodes after the block. Returns the ranks
    of its first nodes, and for each node how far on the next one is, and the letter to it.
    """
    states, n = moves.states, len(block)
    arcs = []
    codes = np.frombuffer(block, np.uint8)
    for code in np.unique(codes):
        at = np.flatnonzero(codes == code)
        for q, cost, to, letter in moves.rows[code]:
            tight = at[(costs[at, q] == cost + costs[at + 1, to]) & (costs[at, q] < NEVER)]
            arcs.append((tight * states + q, (tight + 1) * states + to, ord(letter)))
    at = np.arange(n + is_last)  # what is inserted after the last row of a block belongs to the next one
    for q, cost, to, letter in moves.inserts:
        tight = at[(costs[at, q] == cost + costs[at, to]) & (costs[at, q] < NEVER)]
        arcs.append((tight * states + q, tight * states + to, ord(letter)))
    tail = np.concatenate([a[0] for a in arcs])
    head = np.concatenate([a[1] for a in arcs])
    letter = np.repeat([a[2] for a in arcs], [len(a[0]) for a in arcs])
    size = (n + 1) * states
    nodes = np.arange(size)
    # The least letter of each node, and the kinds of turns that it can lead to. Nodes without arcs end the path.
    rank = np.full(size, 255)
    np.minimum.at(rank, tail, letter)
    final = rank == 255
    rank[final] = 0
    rank[n * states:][final[n * states:]] = -states + ranks[final[n * states:]]
    least = letter == rank[tail]
    tail, head = tail[least], head[least]
    row, ends = nodes // states, np.zeros((size, states), bool)
    ends[nodes[final], nodes[final] % states] = True
    row[tail] = head // states
    ends[tail, head % states] = True
    rank = np.unique(rank, return_inverse=True)[1]
    for _ in range((states * (n + 1)).bit_length()):  # fewer turns are inserted in one place than there are kinds
        there = np.where(ends, rank[row[:, None] * states + np.arange(states)], size)
        onward = there.min(axis=1)
        chosen = there == onward[:, None]
        reached = ends[row[:, None] * states + np.arange(states)] & chosen[:, :, None]
        row = row[row * states + chosen.argmax(axis=1)]
        ends = reached.any(axis=1)
        rank = np.unique(rank * (size + 1) + onward, return_inverse=True)[1]
    best, letters = nodes.copy(), np.zeros(size, np.uint8)
    by_rank = np.argsort(-rank[head], kind="stable")  # the least rank is written last
    best[tail[by_rank]] = head[by_rank]
    letters[tail] = letter[least]
    return rank[:states], (best - nodes).astype(np.int8), letters


def lay_out(best: np.ndarray, start: int) -> np.ndarray:
    """All nodes of the path from ``start`` to its end, by pointers that are doubled."""
    path = np.array([start])
    while best[path[-1]] != path[-1]:
        path = np.concatenate([path, best[path]])
        best = best[best]
    return path[:np.flatnonzero(path == path[-1])[0] + 1]


def whole_conversations(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The same sorted rows in frames that end where a conversation ends."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if len(batch):
            ids = batch[key].to_numpy()
            last = ids == ids[-1]
            if waiting and waiting[-1][key].iloc[-1] != ids[-1] or not last.all():
                yield pd.concat([*waiting, batch[~last]])
                waiting = []
            waiting.append(batch[last])
    if waiting:
        yield pd.concat(waiting)


def find_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``codes`` of the rows and ``audit`` of each conversation ``id``, from sorted rows."""
    moves = Moves()
    audit = lru_cache(100_000)(lambda codes: least_audit(codes, moves))  # most conversations are short and alike
    for rows in whole_conversations(batches, "id"):
        code = rows["code"].to_numpy(np.uint8)
        repeated = rows.duplicated(["id", "said"]).to_numpy() & (code // 4 != FAULTS.index("blank"))
        code = np.where(repeated, code % 4 + 4 * FAULTS.index("duplicate"), code).astype(np.uint8).tobytes()
        ids = rows["id"].to_numpy()
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        codes = [code[a:b] for a, b in zip(starts, np.append(starts[1:], len(ids)))]
        yield pd.DataFrame({"id": ids[starts], "codes": codes, "audit": [
            audit(c) if len(c) < 100 else least_audit(c, moves) for c in codes]})


EDITED = "turn string, role string, text string, edit string, fault string, old_role string, cost int"


def apply_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edited turns, from each conversation's audit followed by its rows."""
    names = ["id", *(c.split()[0] for c in EDITED.split(", "))]
    audit, codes, at, row, said = "", b"", 0, 0, ""

    def next_role() -> str:
        return "assistant" if said == "u" else "user"

    for batch in batches:
        out = []
        for id, own_audit, own_codes, turn, role, text in batch[["id", "audit", "codes", "turn", "role", "text"]].itertuples(
                index=False, name=None):
            if own_audit is not None:
                audit, codes, at, row, said = own_audit, own_codes, 0, 0, ""
            else:
                edit, fault = audit[at], FAULTS[codes[row] // 4]
                at, row = at + 1, row + 1
                new = next_role() if edit == "R" else role
                cost = DELETE if edit == "D" else REROLE * (edit == "R") + CUT_OFF * (fault == "truncated")
                out.append((id, turn, new, text, edit, fault or None, role, cost))
                said = said if edit == "D" else new[0]
            while at < len(audit) and audit[at] == "I":
                new, at = next_role(), at + 1
                out.append((id, None, new, "", "I", None, None, INSERT))
                said = new[0]
        yield pd.DataFrame(out, columns=names)


def repair_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The turns of each conversation with the edits that make it sound.

    One row for each given or inserted turn, in order: the conversation, ``turn``,
    the new ``role``, ``text``, the ``edit`` (K keep, R other role, D delete, I
    insert), ``fault`` (blank, duplicate, truncated or null), ``old_role`` and
    ``cost``. Other columns are left out. Turns go by number, null ones first,
    then by role and text. A null role or text is empty; rows without a
    conversation are left out. All rows of a conversation lie together in one
    partition; :func:`conversation_reports` relies on it.
    """
    given = rows.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", FAULTS.index("blank")).when(end.isin(*".!?"), 0).otherwise(FAULTS.index("truncated"))
    initial = F.left("role", F.lit(1))
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    coded = given.withColumns({"code": fault * 4 + kind, "said": F.xxhash64("role", "text")})
    kept_type = rows.select(conversation).schema[0].dataType.simpleString()
    audits = coded.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "code", "said").mapInPandas(
        find_edits, f"id {kept_type}, codes binary, audit string")
    both = given.unionByName(audits, allowMissingColumns=True).repartition("id").sortWithinPartitions(
        "id", F.isnull("audit"), "turn", "role", "text")
    edited = both.withColumn("turn", F.col("turn").cast("string")).mapInPandas(apply_edits, f"id {kept_type}, {EDITED}")
    return edited.withColumn("turn", F.col("turn").cast(rows.select(turn).schema[0].dataType)).withColumnRenamed("id", conversation)


REPORT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
          "repaired_sha256 string")
IN_ORDER = {"su", "ua", "au"}


class Report:
    """What is known of one conversation after some of its edited turns."""

    def __init__(self):
        self.digest, self.faults, self.edits = sha256(), Counter(), []
        self.turns, self.first, self.last, self.before = 0, None, None, None
        self.illegal = self.cost = self.written = 0

    def add(self, turn, role, text, edit, fault, old_role, cost) -> None:
        self.edits.append(edit)
        self.faults[fault] += 1
        self.cost += cost
        if edit != "D":
            self.digest.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
            self.written += 1
        if edit != "I":
            self.illegal += self.before is not None and self.before + old_role[:1] not in IN_ORDER
            self.before = old_role[:1]
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = self.first or turn, turn, self.turns + 1

    def row(self) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        return (gaps, *(self.faults[f] for f in FAULTS[1:]), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest())


def conversation_reports(edited: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`.

    ``gaps``, the numbers missing between its turns; its ``blank``, ``duplicate`` and
    ``truncated`` rows; ``illegal``, its neighbouring turns whose roles may not follow
    each other; ``cost`` and ``audit`` of the edits; and the SHA-256 of the repaired
    turns, ``role:text`` on a line each. The digest has to read a conversation's
    texts one after the other, so one task reads them, without keeping them.
    """
    names = [conversation, *(c.split()[0] for c in REPORT.split(", "))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, report = None, None
        for batch in batches:
            done = []
            for id, *turn in batch.itertuples(index=False, name=None):
                if report is None or id != now:
                    if report:
                        done.append((now, *report.row()))
                    now, report = id, Report()
                report.add(*turn)
            yield pd.DataFrame(done, columns=names)
        if report:
            yield pd.DataFrame([(now, *report.row())], columns=names)

    columns = [conversation, F.col("turn").cast("string"), *(c.split()[0] for c in EDITED.split(", ")[1:])]
    key = f"{conversation} {edited.schema[conversation].dataType.simpleString()}"
    return edited.select(*columns).mapInPandas(run, f"{key}, {REPORT}")
