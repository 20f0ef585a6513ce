"""The trie of conversations against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from starload.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, path string"


def _expected(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))

    def total(node, leaf, own):
        return own(node) + sum(total(x, leaf, own) for x in children[node]) + (leaf if not children[node] else 0)

    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]),
             total(node, 1, lambda x: 0), total(node, 0, lambda x: (len(members[x]) - 1) * len(x[-1][1]) if x else 0),
             hashlib.sha256(",".join(str(c) for c in sorted(m) if len(convs[c]) == len(node)).encode()).hexdigest())
            for node, m in members.items()}


@pytest.mark.parametrize("container_turns", [5, 10_000])
def test_nodes_equal_a_trie_in_memory(spark, container_turns):
    rng = random.Random(3)
    # Made-up turns from a small stock, so that beginnings and whole conversations repeat.
    convs = {c: [("user" if t % 2 == 0 else "assistant", "héllo"[:rng.randrange(4)]) for t in range(rng.randrange(7))]
             for c in range(-5, 120)}
    convs |= {200 + c: [("system", "the same"), ("user", "question")] + [("user", "x")] * 40 for c in range(50)}
    rows = spark.createDataFrame([(c, [{"role": r, "text": t} for r, t in turns]) for c, turns in convs.items()],
                                 "conv_id long, turns array<struct<role: string, text: string>>")
    found = [tuple(r) for r in conversation_trie.build_trie(rows, container_turns).collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(convs)


def test_turns_with_nulls_and_repeats(spark):
    # Made-up turns: null numbers, roles and texts, a repeated row, a repeated number, a row without conversation.
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (1, 2, "user", "b"), (2, 0, "user", None), (2, 0, "assistant", "z"), (None, 0, "user", "q")]
    turns = spark.createDataFrame([r + (7, "clash") for r in rows], SCHEMA)
    convs = conversation_trie.collect_turns(turns)
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in convs.collect()}
    assert got == {1: [("", "a"), ("user", "b"), ("user", "b")], 2: [("assistant", "z"), ("user", "")]}
    assert {tuple(r) for r in conversation_trie.build_trie(convs).collect()} == _expected(got)
    assert conversation_trie.build_trie(conversation_trie.collect_turns(turns.limit(0))).collect() == []
