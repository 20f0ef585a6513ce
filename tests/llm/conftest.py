"""Small corpora that the tests build themselves."""

from __future__ import annotations

import random

import pytest

WORDS = ["alder", "basin", "cedar", "delta", "ember", "fjord", "grove", "haven", "inlet", "jetty", "knoll", "larch",
         "marsh", "north", "ocean", "pines", "quiet", "river", "stone", "tides", "under", "valley", "water", "yonder"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def passage(seed: int, words: int) -> str:
    """Random words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds documents from a list of texts or a dict by id."""
    def build(texts, lang="en"):
        rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
        return spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t in rows], SCHEMA)
    return build


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Nulls in every column, empty, blank, very long and repeated texts, and columns with names the operators use."""
    long = passage(1, 30_000)
    rows = [(1, None, None, None, None), (2, "", "en", "web", 0), (3, " \n\t ", "en", None, 4), (4, "one", None, "web", 3),
            (5, long, "en", "web", len(long)), (6, long, "en", "web", len(long)), (6, long, "en", "web", len(long)),
            (7, "\n".join([passage(2, 60)] * 3), "en", "web", 0), (None, passage(3, 70), "en", "web", 0), (None, None, None, None, None),
            (8, "ünï cødé 𝒳 \x00 end", "de", "web", 1)]
    clashing = ["n", "node", "row", "key", "size", "shard", "runs", "digest", "score", "spans", "n_deleted", "component"]
    return spark.createDataFrame([r + (7,) * len(clashing) for r in rows], SCHEMA + "".join(f", {c} int" for c in clashing))
