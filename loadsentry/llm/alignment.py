"""Simple tree matching: which nodes of two ordered trees correspond, and one tree that holds both.

A tree is ``[tag, role, children]``. Two nodes can only correspond if their tags
are equal and their parents correspond, and siblings keep their order.
"""

from __future__ import annotations

from collections.abc import Iterator

Tree = list  # [tag, role, [trees]]
# Pairs of corresponding children, the last one first: (earlier pairs, place in a, place in b, pairs below).
Pairs = tuple | None


def match(a: Tree, b: Tree) -> tuple[int, Pairs]:
    """The highest score of any correspondence of both trees, and its pairs of children.

    A pair of nodes scores 1, or 2 if their roles are equal too. Every pair of
    nodes of the same depth is compared once at most.
    """
    if a[0] != b[0]:
        return 0, None
    own = 2 if a[1] == b[1] else 1
    if not a[2] or not b[2]:
        return own, None
    above: list[tuple[int, Pairs]] = [(0, None)] * (len(b[2]) + 1)
    for i, x in enumerate(a[2]):
        row: list[tuple[int, Pairs]] = [(0, None)]
        for j, y in enumerate(b[2]):
            best = above[j + 1] if above[j + 1][0] >= row[j][0] else row[j]
            score, below = match(x, y)
            if score and above[j][0] + score > best[0]:
                best = above[j][0] + score, (above[j][1], i, j, below)
            row.append(best)
        above = row
    return own + above[-1][0], above[-1][1]


def in_order(pairs: Pairs) -> list[tuple[int, int, Pairs]]:
    found = []
    while pairs:
        pairs, *pair = pairs
        found.append(tuple(pair))
    return found[::-1]


def merge(a: Tree, b: Tree) -> Tree:
    """``a`` with the nodes of ``b`` that correspond to none of its own, each at its place. The roots' tags must be equal."""
    def join(a: Tree, b: Tree, pairs: Pairs) -> Tree:
        children, i, j = [], 0, 0
        for next_i, next_j, below in in_order(pairs):
            children += a[2][i:next_i] + b[2][j:next_j] + [join(a[2][next_i], b[2][next_j], below)]
            i, j = next_i + 1, next_j + 1
        return [a[0], a[1], children + a[2][i:] + b[2][j:]]

    return join(a, b, match(a, b)[1])


def preorder(tree: Tree) -> Iterator[Tree]:
    yield tree
    for child in tree[2]:
        yield from preorder(child)


def places(tree: Tree, part: Tree) -> list[int | None]:
    """For each node of ``part``, in preorder, the number of its node in ``tree``, or None if it has none there."""
    numbers = {id(node): n for n, node in enumerate(preorder(tree))}
    found: dict[int, int] = {}

    def walk(a: Tree, b: Tree, pairs: Pairs) -> None:
        found[id(b)] = numbers[id(a)]
        for i, j, below in in_order(pairs):
            walk(a[2][i], b[2][j], below)

    walk(tree, part, match(tree, part)[1])
    return [found.get(id(node)) for node in preorder(part)]
