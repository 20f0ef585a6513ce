"""Language identification by string kernels over the distinct n-grams of a text."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.text import Memo, among, map_rows

UNDETERMINED = "und"
_BITS = 7  # symbols of the alphabet: the most frequent characters of the sample, and one for all others
_SLICE = 1 << 20  # characters of a text that are looked up at once
_ROWS = 64  # texts whose n-grams are multiplied at once


class Familiarity:
    """Tells texts in the learned languages from others, by how common their runs of three letters are.

    A run counts with the language in which it is most common, so that a text may mix languages. One half of
    the labelled texts gives these frequencies, the other half how far a text may deviate from them.
    """

    def __init__(self, texts: list[str], labels: np.ndarray):
        halves = [[], []]
        for label in np.unique(labels):
            same = [texts[i] for i in np.flatnonzero(labels == label)]
            halves[0].append(np.concatenate([_letter_runs(t) for t in same[::2]]))
            halves[1] += same[1::2] or same
        self.runs = np.unique(np.concatenate(halves[0]))
        share = np.zeros(len(self.runs) + 1)  # the last one is for runs that no text has
        for found in filter(len, halves[0]):
            counts = np.bincount(np.searchsorted(self.runs, found), minlength=len(share))
            share = np.maximum(share, (counts + 0.5) / len(found))
        self.surprise = -np.log(np.maximum(share, 1e-9))
        each = [v for v in map(self._surprises, halves[1]) if len(v)]
        self.limit, self.noise = np.inf, 0.0
        if each:
            middle, high = np.quantile([v.mean() for v in each], [0.5, 0.99])
            self.limit = middle + 2 * (high - middle)
            self.noise = 3 * np.sqrt(3) * np.concatenate(each).std()  # neighbouring runs share letters: a third of them count

    def _surprises(self, text: str) -> np.ndarray:
        runs = _letter_runs(text)
        at = np.searchsorted(self.runs, runs)
        at[~among(runs, self.runs)] = len(self.runs)
        return self.surprise[at]

    def holds(self, text: str) -> bool:
        """Whether a text may be in a learned language; short texts may deviate more."""
        values = self._surprises(text)
        return not len(values) or values.mean() <= self.limit + self.noise / np.sqrt(len(values))


def _letters(end: int) -> np.ndarray:
    """Which code points below ``end`` are letters, marks on letters or the blank."""
    return np.fromiter((c == 32 or unicodedata.category(chr(c))[0] in "LM" for c in range(end)), bool, end)


_LETTERS = Memo(_letters)


def _letter_runs(text: str) -> np.ndarray:
    """Every run of three letters as a number; blanks before and after a word count as letters."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = _LETTERS[0x110000][points]
    inside = letter[:-2] & letter[1:-1] & letter[2:] & (points[1:-1] != 32)
    first, second, third = (points[i:len(points) - 2 + i][inside].astype(np.uint64) for i in range(3))
    return first << np.uint64(42) | second << np.uint64(21) | third


@dataclass
class LanguageModel:
    """One-versus-rest kernel ridge regression over landmark texts."""

    alphabet: np.ndarray  # code points, symbol 1 first
    grams: np.ndarray  # codes of the n-grams that the landmarks have
    weights: np.ndarray  # n-grams x languages: the landmarks that have an n-gram, by their weights
    bias: np.ndarray  # by language
    languages: list[str]
    familiarity: Familiarity | None = None

    def scorer(self) -> "Scorer":
        return Scorer(self.alphabet, self.grams, self)


class Scorer:
    """Presence vectors of texts over a set of n-grams, and their scores."""

    def __init__(self, alphabet: np.ndarray, grams: np.ndarray, model: LanguageModel | None = None):
        self.symbols = np.zeros(0x110000, np.uint32)
        self.symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self.columns = np.full(1 << 3 * _BITS, len(grams), np.int32)
        self.columns[grams] = np.arange(len(grams))
        self.model, self.n = model, len(grams)

    def codes(self, text: str) -> np.ndarray:
        """Codes of all 1-, 2- and 3-grams."""
        a = self.symbols[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        pairs = a[:-1] << _BITS | a[1:]
        return np.concatenate([a, pairs, pairs[:-1] << _BITS | a[2:]])

    def presence(self, texts: list[str]) -> np.ndarray:
        found = np.zeros((len(texts), self.n + 1), np.float32)
        for row, text in zip(found, texts, strict=True):
            text = f" {text.lower()} "
            for at in range(0, len(text), _SLICE):
                row[self.columns[self.codes(text[at:at + _SLICE + 2])]] = 1
        found = found[:, :-1]
        return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))

    def score(self, texts: list[str]) -> np.ndarray:
        return self.presence(texts) @ self.model.weights + self.model.bias


def learn_languages(docs: DataFrame, per_language: int = 400, landmarks: int = 160, max_chars: int = 20_000,
                    ridge: float = 1e-3) -> LanguageModel:
    """Learn from the rows of ``docs`` whose ``lang`` is known.

    The sample holds at most ``per_language`` texts of each language, those of 20 to
    ``max_chars`` characters whose ids have the smallest hashes. Landmarks are drawn evenly
    from it. The Nystrom approximation maps every text to its kernel values with them.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.length("text").between(20, max_chars))
    at = F.xxhash64("doc_id")
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    sample = [r for lang in languages for r in
              known.filter(F.col("lang") == lang).select("lang", "text", at.alias("at")).orderBy("at").limit(per_language).collect()]
    texts, labels = [r.text for r in sample], np.array([languages.index(r.lang) for r in sample], int)
    if not texts:
        return LanguageModel(np.zeros(0, int), np.zeros(0, int), np.zeros((0, 0)), np.zeros(0), [])
    points, counts = np.unique(np.frombuffer("".join(texts).lower().encode("utf-32-le", "replace"), np.uint32), return_counts=True)
    alphabet = points[np.argsort(-counts, kind="stable")][:(1 << _BITS) - 1]
    chosen = [i for k in range(len(languages)) for i in np.flatnonzero(labels == k)[:max(1, landmarks // len(languages))]]
    plain = Scorer(alphabet, np.zeros(0, int))
    grams = np.unique(np.concatenate([np.unique(plain.codes(f" {texts[i].lower()} ")) for i in chosen]))
    scorer = Scorer(alphabet, grams)
    marks = scorer.presence([texts[i] for i in chosen]).T
    values, vectors = np.linalg.eigh((marks.T @ marks).astype(np.float64))
    root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    mapped = np.concatenate([scorer.presence(texts[i:i + _ROWS]) @ marks for i in range(0, len(texts), _ROWS)]) @ root
    mapped = np.c_[mapped, np.ones(len(mapped))]
    targets = np.where(labels[:, None] == np.arange(len(languages)), 1.0, -1.0)
    share = 1 / np.bincount(labels, minlength=len(languages))[labels][:, None]  # languages weigh the same
    solved = np.linalg.solve(mapped.T @ (share * mapped) + ridge * np.eye(mapped.shape[1]), mapped.T @ (share * targets))
    # The kernel is an inner product, so the landmarks' weights add up to weights of the n-grams.
    return LanguageModel(alphabet, grams, (marks @ (root @ solved[:-1])).astype(np.float32), solved[-1], languages, Familiarity(texts, labels))


def identify_languages(docs: DataFrame, model: LanguageModel, reject: bool = False) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1, 0.5: undecided) of every whole text.

    A text that is null, empty or without a letter gets ``und`` and the score 0, and so
    does every text if the model has no languages. With ``reject``, so does a text that is
    unlike all learned languages; otherwise it gets the nearest. Repeated rows give repeated results.
    """
    def rows():
        scorer = model.scorer()

        def convert(batch):
            texts = [t or "" for t in batch["text"].to_pylist()]
            predicted, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            known = [i for i, t in enumerate(texts) if model.languages and any(map(str.isalpha, t))
                     and (not reject or model.familiarity.holds(t))]
            for at in range(0, len(known), _ROWS):
                part = known[at:at + _ROWS]
                values = scorer.score([texts[i] for i in part])
                for i, best, value in zip(part, values.argmax(1), values.max(1), strict=True):
                    predicted[i], scores[i] = model.languages[best], float(np.clip((1 + value) / 2, 0, 1))
            return {"doc_id": batch["doc_id"], "lang_pred": predicted, "score": scores}
        return convert

    return map_rows(docs.select("doc_id", "text"), rows, "doc_id long, lang_pred string, score double")
