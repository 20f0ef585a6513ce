"""Toxicity scores from a learned lexicon, misspellings of its terms, and the words around them."""

from __future__ import annotations

import re
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.text import Memo, map_rows

_QUOTES = re.compile("[\"'“”„«»‘’`]")
#: Words that report what someone else said.
REPORTING = frozenset("said says wrote called calls quoted quote word term insult slur means".split())
_WINDOW = 4  # words on either side of a term that tell quotation from abuse
_STEM = 4  # letters of the shortest stem
_PUNCTUATION = string.punctuation + "“”„«»‘’…–—¿¡"


class _State(dict):
    """Trie nodes with their edits; looks up the next state by letter."""

    def __init__(self, lexicon: FuzzyLexicon, nodes: frozenset):
        super().__init__()
        self.lexicon, self.nodes = lexicon, nodes
        self.found = min((edits for node, edits in nodes if node in lexicon.ends), default=None)

    def __missing__(self, letter: str) -> _State | None:
        state = self[letter] = self.lexicon.state(self.lexicon.move(self.nodes, letter))
        return state


class FuzzyLexicon:
    """A trie of terms run together with Levenshtein automata.

    A state holds the trie nodes that the letters so far can lead to and the edits each
    has cost, so one pass over a word compares it with every term. States and moves are
    built on first use. Terms of 5 letters allow one edit, terms of 8 allow two, shorter
    ones none. A term that ends in ``*`` is a stem and takes any ending, without edits.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.budget = [0]
        self.ends: dict[int, bool] = {}
        for term in terms:
            word, node = term.rstrip("*"), 0
            allowed = 0 if term.endswith("*") else 2 if len(word) >= 8 else len(word) >= 5
            self.budget[0] = max(self.budget[0], allowed)
            for letter in word:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.budget.append(0)
                node = self.children[node][letter]
                self.budget[node] = max(self.budget[node], allowed)
            self.ends[node] = term.endswith("*")
        self.states: dict[frozenset, _State | None] = {frozenset(): None}
        self.start = self.state(self._closed({0: 0}))

    def state(self, nodes: frozenset) -> _State | None:
        if nodes not in self.states:
            self.states[nodes] = _State(self, nodes)
        return self.states[nodes]

    def _closed(self, nodes: dict[int, int]) -> frozenset:
        """Adds what skipping letters of a term reaches, and drops nodes that cost too much."""
        todo = list(nodes)
        while todo:
            node = todo.pop()
            for child in self.children[node].values():
                if nodes[node] + 1 <= self.budget[child] and nodes[node] + 1 < nodes.get(child, 99):
                    nodes[child] = nodes[node] + 1
                    todo.append(child)
        return frozenset((n, e) for n, e in nodes.items() if e <= self.budget[n])

    def move(self, state: frozenset, letter: str) -> frozenset:
        nodes: dict[int, int] = {}
        for node, edits in state:
            reached = [(node, edits + 1)] + [(c, edits + (x != letter)) for x, c in self.children[node].items()]
            if self.ends.get(node) and edits == 0:
                reached.append((node, 0))
            for n, e in reached:
                nodes[n] = min(e, nodes.get(n, 99))
        return self._closed({n: e for n, e in nodes.items() if e <= self.budget[n]})

    def distance(self, word: str) -> int | None:
        """Edits between the word and the nearest term; None if it is too far from all."""
        state = self.start
        for letter in word:
            state = state[letter]
            if state is None:
                return None
        return state.found


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray  # of the features below, the constant last

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features @ self.weights[:-1] + self.weights[-1])))


def context_features(text: str, distances: Memo) -> list[float]:
    """Used terms, misspelled terms and quoted terms (logarithms of counts), and whether any is used."""
    words = text.split()
    used = fuzzy = quoted = 0
    for at, found in enumerate(map(distances.__getitem__, words)):
        if found is not None:
            near = words[max(0, at - _WINDOW):at + _WINDOW + 1]
            before, after = " ".join(near[:min(at, _WINDOW) + 1]), " ".join(near[min(at, _WINDOW):])
            if _QUOTES.search(before) and _QUOTES.search(after) or REPORTING & {w.lower() for w in near}:
                quoted += 1
            elif found:
                fuzzy += 1
            else:
                used += 1
    return [np.log1p(used), np.log1p(fuzzy), np.log1p(quoted), float(used > 0)]


def word_distances(terms: list[str]) -> Memo:
    lexicon = FuzzyLexicon(terms)
    return Memo(lambda word: lexicon.distance(word.strip(_PUNCTUATION).lower()))


def learn_toxicity(labelled: DataFrame, sample: int = 10_000, least: float = 0.02, precision: float = 0.9) -> ToxicityModel:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``toxic`` 0 or 1; other rows are left out).

    At most about ``sample`` rows are used, chosen by the hashes of their ids. A term
    enters the lexicon if at least a share of ``least`` of the toxic texts hold it and, weighted by class,
    ``precision`` of its texts are toxic. Stems stand for terms that occur with many endings.
    """
    labelled = labelled.filter(F.col("toxic").isin(0, 1) & F.col("text").isNotNull()).select("doc_id", "text", "toxic")
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel([], np.array([0.0] * 4 + [6.0 if 1 in sizes else -6.0]))
    share = min(1.0, sample / sum(sizes.values()))
    labelled = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def counted(part: DataFrame, known: frozenset | None = None) -> DataFrame:
        """Texts that hold each word or stem."""
        def rows():
            clean = Memo(lambda word: _forms(word) if known is None else [f for f in _forms(word) if f in known])

            def convert(batch):
                counts = Counter()
                for text in batch["text"].to_pylist():
                    counts.update({form for word in set(text.split()) for form in clean[word]})
                return {"term": list(counts), "n": list(counts.values())}
            return convert
        return map_rows(part.select("text"), rows, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))

    toxic = {r.term: r.n for r in counted(labelled.filter("toxic = 1")).filter(F.col("n") >= max(5, least * share * sizes[1]))
             .orderBy(F.desc("n"), "term").limit(100_000).collect()}
    clean = {r.term: r.n for r in counted(labelled.filter("toxic = 0"), frozenset(toxic)).collect()}
    odds = sizes[1] / sizes[0]
    sure = {t: n for t, n in toxic.items() if n / (n + clean.get(t, 0) * odds + 0.5) >= precision}
    terms = _shortest(sure)

    def features():
        distances = word_distances(terms)

        def convert(batch):
            return {"x": [context_features(t, distances) for t in batch["text"].to_pylist()], "y": batch["toxic"]}
        return convert
    rows = map_rows(labelled, features, "x array<double>, y int").groupBy("x", "y").count().collect()
    return ToxicityModel(terms, _logistic(np.array([r.x for r in rows]), np.array([r.y for r in rows]),
                                          np.array([r["count"] for r in rows], float)))


def _forms(word: str) -> list[str]:
    word = word.strip(_PUNCTUATION).lower()
    return [word, *(f"{word[:n]}*" for n in range(_STEM, min(len(word), _STEM + 4)))] if len(word) >= _STEM else []


def _shortest(sure: dict[str, int]) -> list[str]:
    """Words, and stems where no single word makes up most of what the stem covers."""
    words = {t: n for t, n in sure.items() if not t.endswith("*")}
    stems: list[str] = []
    for stem in sorted((t for t in sure if t.endswith("*")), key=len):
        prefix = stem[:-1]
        main = max((n for w, n in words.items() if w.startswith(prefix)), default=0)
        if main < 0.5 * sure[stem] and not any(prefix.startswith(s[:-1]) for s in stems):
            stems.append(stem)
    return sorted(stems + [w for w in words if not any(w.startswith(s[:-1]) for s in stems)])


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    penalty = ridge * np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ ((n * p * (1 - p))[:, None] * x) + penalty + 1e-9 * np.eye(len(w)),
                               x.T @ (n * (y - p)) - penalty @ w)
        w += np.clip(step, -5, 5)
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; null texts count as empty.

    Repeated rows give repeated results.
    """
    def rows():
        distances = word_distances(model.terms)

        def convert(batch):
            x = np.array([context_features(t or "", distances) for t in batch["text"].to_pylist()]).reshape(-1, 4)
            return {"doc_id": batch["doc_id"], "score": model.score(x)}
        return convert

    return map_rows(docs.select("doc_id", "text"), rows, "doc_id long, score double")
