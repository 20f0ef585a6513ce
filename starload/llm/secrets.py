"""Finds credentials in text: by fixed patterns, and by formats learned from what these find."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.text import Memo, map_rows

#: Kinds in the order in which spans that start together are listed; LEARNED ones come last.
KINDS = ("assign", "access", "hex")
LEARNED = "format"
_ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_KEYWORDS = ("password", "passwd", "secret", "token", "api")
#: Character classes that a format is made of; every other character stands for itself.
_CLASSES = str.maketrans({c: k for k, s in {"h": "abcdef", "l": "ghijklmnopqrstuvwxyz", "U": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                            "d": "0123456789"}.items() for c in s})
_END = "$"
#: Spark cuts the groups of a window early if at most about this many of their rows are kept.
_EARLY_CUT = 900


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the credential itself) of the fixed patterns, in order."""
    spans, lower = [], text.lower()
    if any(word in lower for word in _KEYWORDS):
        spans += [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(spans)


def candidates(text: str, spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int]]:
    """Long runs of credential characters that no pattern has claimed."""
    return [(m.start(), m.end()) for m in _CANDIDATE.finditer(text)
            if not any(s[0] < m.end() and m.start() < s[2] for s in spans)]


class Automaton:
    """A probabilistic automaton of strings, inferred by merging states of their prefix tree.

    Two states are merged if the frequencies of their next symbols, and of the states
    these lead to, differ by less than Hoeffding's bound at the level ``alpha``.
    """

    def __init__(self, strings: Counter, alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.counts: list[Counter] = [Counter()]
        for string, n in strings.items():
            state = 0
            for symbol in string + _END:
                self.counts[state][symbol] += n
                if symbol != _END:
                    if symbol not in self.next[state]:
                        self.next[state][symbol] = len(self.next)
                        self.next.append({})
                        self.counts.append(Counter())
                    state = self.next[state][symbol]
        self._merge(math.sqrt(0.5 * math.log(2 / alpha)))
        self.symbols = len({s for c in self.counts for s in c}) + 1

    def _merge(self, bound: float) -> None:
        kept, edge = [0], [(0, s) for s in sorted(self.next[0])]
        while edge:
            parent, symbol = edge.pop(0)
            state = self.next[parent][symbol]
            if state in kept:
                continue
            for other in kept:
                if self._compatible(other, state, bound):
                    self.next[parent][symbol] = other
                    self._fold(other, state)
                    edge = [(q, s) for q in kept for s in sorted(self.next[q]) if self.next[q][s] not in kept]
                    break
            else:
                kept.append(state)
                edge += [(state, s) for s in sorted(self.next[state])]

    def _compatible(self, a: int, b: int, bound: float) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.counts[a].total(), self.counts[b].total()
            if not n or not m:
                continue
            limit = bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.counts[a][s] / n - self.counts[b][s] / m) > limit for s in self.counts[a] | self.counts[b]):
                return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[b] if s in self.next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            if a == b:
                continue
            self.counts[a] += self.counts[b]
            for symbol, target in self.next[b].items():
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], target))
                else:
                    self.next[a][symbol] = target

    def score(self, string: str) -> float:
        """Mean log-likelihood of a symbol; unseen symbols count as half an observation."""
        state, total = 0, 0.0
        for symbol in string + _END:
            counts = self.counts[state] if state is not None else Counter()
            total += math.log((counts[symbol] + 0.5) / (counts.total() + 0.5 * self.symbols))
            state = self.next[state].get(symbol) if state is not None else None
        return total / (len(string) + 1)


class Formats:
    """An automaton for each kind of credential, with its typical scores, and one for ordinary strings.

    The strings that no pattern claimed hold credentials too. Those that are likelier as
    credentials are taken out before ordinary strings are learned, again until none is left.
    """

    def __init__(self, labelled: list[tuple[int, str]], least: int = 30, tail: float = 0.02, odds: float = 1000, rounds: int = 5):
        strings = defaultdict(Counter)
        for kind, value in labelled:
            strings[kind][value.translate(_CLASSES)] += 1
        strings.pop(len(KINDS), None)
        self.odds, self.kinds = math.log(odds), []
        for _, values in sorted(strings.items()):
            if values.total() >= least:
                automaton = Automaton(values)
                scores = [automaton.score(v) for v in values.elements()]
                self.kinds.append((automaton, *np.quantile(scores, [tail, 1 - tail])))
        plain = [value for kind, value in labelled if kind == len(KINDS)]
        for _ in range(rounds):
            shapes = Counter(v.translate(_CLASSES) for v in plain)
            shapes += Counter(v.upper().translate(_CLASSES) for v in plain if v.isalpha())  # headings
            self.plain = Automaton(shapes)
            ordinary = [v for v in plain if self._evidence(v) <= 0]
            if len(ordinary) == len(plain):
                break
            plain = ordinary

    def _evidence(self, value: str) -> float:
        """Log of how much likelier the string is as a credential than as plain text; -inf if no format finds it typical."""
        shape = value.translate(_CLASSES)
        scores = [score for automaton, low, high in self.kinds if low <= (score := automaton.score(shape)) <= high]
        return (max(scores) - self.plain.score(shape)) * (len(shape) + 1) if scores else -math.inf

    def fits(self, value: str) -> bool:
        """Whether a string is as likely under some format as its own credentials, and ``odds`` times likelier than as plain text."""
        return self._evidence(value) > self.odds


def learn_formats(docs: DataFrame, sample: int = 3000) -> Formats:
    """Formats of the credentials that the fixed patterns find in ``docs``, learned from a sample."""
    return Formats([(r.kind, r.value) for r in sample_strings(docs, sample).collect()])


def sample_strings(docs: DataFrame, sample: int) -> DataFrame:
    """``kind`` and ``value``: at most ``sample`` distinct credentials of each kind, and as many unclaimed strings.

    They are those with the smallest hashes over all documents. Each kind is dealt
    into slices by hash, small enough for Spark to cut them in every task before it sorts them in one.
    """
    def rows():
        def convert(batch):
            out = []
            for text in batch["text"].to_pylist():
                spans = pattern_spans(text or "")
                out += [(kind, text[start:end]) for _, kind, end, start in spans]
                out += [(len(KINDS), text[a:b]) for a, b in candidates(text or "", spans)]
            return {"kind": [k for k, _ in out], "value": [v[:256] for _, v in out]}
        return convert

    found = map_rows(docs.select("text"), rows, "kind int, value string").withColumn("at", F.xxhash64("value"))
    slices = math.ceil(sample / _EARLY_CUT)
    place = F.row_number().over(Window.partitionBy("kind", F.pmod("at", F.lit(slices))).orderBy("at", "value"))
    return found.distinct().withColumn("place", place).filter(F.col("place") <= sample // slices).select("kind", "value")


def find_secrets(docs: DataFrame, formats: Formats | None = None) -> DataFrame:
    """``doc_id`` and ``spans``: array of (kind, start, end), ordered by start, then kind.

    Offsets are code points, ends exclusive. Spans of the fixed patterns are always kept;
    strings that fit a learned format add spans of the kind ``format``. A null or empty
    text has no spans; repeated rows give repeated results.
    """
    formats = formats or learn_formats(docs)
    names = (*KINDS, LEARNED)

    def rows():
        fits = Memo(formats.fits)

        def convert(batch):
            out = []
            for text in batch["text"].to_pylist():
                spans = pattern_spans(text or "")
                more = [(a, len(KINDS), b, a) for a, b in candidates(text or "", spans) if fits[text[a:b]]]
                out.append([{"kind": names[k], "start": a, "end": b} for a, k, b, _ in sorted(spans + more)])
            return {"doc_id": batch["doc_id"], "spans": out}
        return convert

    return map_rows(docs.select("doc_id", "text"), rows, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")
