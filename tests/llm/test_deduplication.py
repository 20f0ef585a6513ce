"""Repeated lines, repeated passages, near-duplicates and benchmark leaks against brute force or planted cases."""

from __future__ import annotations

import random
from itertools import combinations

from starload.llm import decontaminate, line_dedup, near_duplicates, substring_dedup
from starload.llm.text import hashes_of_words

from .conftest import passage


def test_later_copies_of_line_runs_go_and_the_earliest_stays(corpus):
    run = [passage(1, 6), passage(2, 7), "", passage(3, 8)]
    texts = {1: "\n".join(["first own line of this text", *run]), 2: "\n".join([*run, "second own line of this text"]),
             3: "yes\nno\nyes", 4: "yes\nanother own line of text", 5: "\n".join(run[:2] * 2)}
    kept = {r.doc_id: (r.text, r.n_deleted) for r in line_dedup.delete_repeated_lines(corpus(texts)).collect()}
    assert kept[1] == (texts[1], 0)
    assert kept[2] == ("second own line of this text", 4)
    assert kept[3] == (texts[3], 0) and kept[4] == (texts[4], 0)  # too few words to count
    assert kept[5][0].strip() == ""


def test_short_lines_count_as_repeated_whatever_the_script(corpus):
    short = ["All rights reserved.", "And so on.", "版权所有，翻印必究。"]
    texts = {i: "\n".join([passage(i, 6), short[i % 3], passage(10 + i, 6)]) for i in range(9)}
    kept = {r.doc_id: r.text for r in line_dedup.delete_repeated_lines(corpus(texts)).collect()}
    assert kept == {i: t if i < 3 else f"{passage(i, 6)}\n{passage(10 + i, 6)}" for i, t in texts.items()}


def _without_repeated_runs(texts: dict[int, str], least: int) -> dict[int, str]:
    """Compares all runs of any length; a later copy goes, except for lines that it shares with the first."""
    first, gone = {}, {i: set() for i in texts}
    for i, text in sorted(texts.items()):
        lines = text.split("\n")
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if sum(map(len, run)) >= least:
                    doc, at = first.setdefault(run, (i, start))
                    if (doc, at) != (i, start):
                        gone[i] |= set(range(max(start, at + len(run)) if doc == i else start, end))
    return {i: "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone[i]) for i, text in texts.items()}


def test_repeated_line_runs_match_brute_force(corpus):
    rng = random.Random(7)
    texts = {i: "\n".join(rng.choices(["a", "b", "cd", "efg", "hijkl", "mnopqrs"], [6, 3, 3, 2, 1, 1], k=rng.randrange(1, 14))) for i in range(12)}
    texts[0] = "\n".join(["to"] * 5)
    for least in (4, 9):
        rows = line_dedup.delete_repeated_lines(corpus(texts), least).collect()
        assert {r.doc_id: r.text for r in rows} == _without_repeated_runs(texts, least)


def _without_repeated_windows(texts: dict[int, str], window: int) -> dict[int, tuple[int, str]]:
    first, kept = {}, {}
    for i, text in sorted(texts.items()):
        words = text.split()
        runs = [tuple(words[j:j + window]) for j in range(len(words) - window + 1)]
        gone = {j + k for j, run in enumerate(runs) if first.get(run, i) < i for k in range(window)}
        for run in runs:
            first.setdefault(run, i)
        kept[i] = len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)
    return kept


def test_repeated_passages_match_brute_force(corpus):
    shared = [passage(100 + i, 70) for i in range(4)]
    texts = {i: " ".join([passage(i, 20 + i), shared[i % 4], passage(50 + i, 30), shared[i * 7 % 4][:300]]) for i in range(40)}
    texts |= {40: "same " * 200, 41: "same " * 120, 42: shared[0], 43: " ".join(shared[0].split()[:49])}
    rows = substring_dedup.remove_repeated_passages(corpus(texts)).collect()
    assert {r.doc_id: (r.n_removed, r.text) for r in rows} == _without_repeated_windows(texts, 50)


def _groups(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    sets, group = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_near_duplicate_groups_match_brute_force(corpus):
    texts = {}
    for base in range(12):  # copies with ever more words changed, around and beyond the threshold
        words = passage(base, 30 + 9 * base).split()
        for copy in range(8):
            changed = list(words)
            for j in range(copy):
                changed[(j * 17 + copy) % len(words)] = f"changed{base}x{copy}x{j}"
            texts[len(texts)] = " ".join(changed)
    words = passage(99, 80).split()
    for copy in range(120):  # one large group, far more than are compared at once
        texts[len(texts)] = " ".join([*words[:copy % 80], f"own{copy}", *words[copy % 80:]])
    texts |= {1000: "", 1001: "two words", 1002: "TWO  words", 1003: "two word"}
    rows = near_duplicates.near_duplicate_groups(corpus(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _groups(texts)


def test_word_hashes_tell_words_apart_wherever_they_stand():
    words = (passage(8, 200_000) + " ab ba Ab a b").encode().split()  # longer than one piece
    hashes = hashes_of_words(b"\t " + b" \n".join(words) + b" ")
    assert len(hashes) == len(words) and len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))
    assert hashes_of_words(b"AB cd", any_case=True).tolist() == hashes_of_words(b" ab\r\ncd").tolist()
    assert len(hashes_of_words(b"")) == len(hashes_of_words(b" \n")) == 0


def test_one_document_of_each_group_stays(corpus):
    text = passage(5, 90)
    kept = near_duplicates.keep_one_of_each_group(corpus({3: text, 4: text + " more", 5: passage(6, 90), 6: "", 7: ""}))
    assert sorted(r.doc_id for r in kept.collect()) == [3, 5, 6, 7]


def test_planted_benchmark_items_are_found(spark, corpus):
    items = {i: passage(200 + i, 30) for i in range(5)}
    edited = items[1].split()
    edited[1] = "changed"
    texts = {1: f"{passage(1, 80)} {items[0].upper()}! {passage(2, 80)}", 2: passage(3, 90) + " " + " ".join(edited),
             3: passage(4, 200), 4: " ".join(items[2].split()[:12]) + " " + passage(5, 50)}
    benchmark = spark.createDataFrame([(i, t) for i, t in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(corpus(texts), benchmark).collect()}
    assert found == {(1, 0), (2, 1)}
    assert sorted(r.doc_id for r in decontaminate.decontaminate(corpus(texts), benchmark).collect()) == [3, 4]
