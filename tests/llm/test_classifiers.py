"""Language, toxicity and secrets: accuracy on texts the models have not seen."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from starload.llm import language, secrets, toxicity

from .conftest import SCHEMA, WORDS, passage

#: Common words of three languages.
SPEECH = {"en": "the and of with that this from have were which their would there about".split(),
          "de": "der und die nicht mit ein auch sich werden haben sind einer über können".split(),
          "fr": "les des une dans que pour avec est sur pas plus être cette leurs".split()}


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(SPEECH[lang], k=12)), lang, None, 0) for i in range(300) for lang in [list(SPEECH)[i % 3]]]
    model = language.learn_languages(spark.createDataFrame(rows[:200], SCHEMA))
    unseen = {r[0]: r[2] for r in rows[200:]}
    found = language.identify_languages(spark.createDataFrame(rows[200:] + [(999, "12 34 !", None, None, 0)], SCHEMA), model).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id: r.lang_pred for r in found} == unseen | {999: "und"}


def test_toxicity_of_unseen_texts_with_misspelled_terms(spark):
    # "blorgface" and "snivelrat" are insults made up for this test.
    rng = random.Random(3)

    def insult(i: int) -> str:
        word = ["blorgface", "snivelrat"][i % 4 // 2]
        at = rng.randrange(len(word))
        return word if i % 5 else word[:at] + rng.choice("bdkmpz") + word[at + 1:]

    def plain(words: int) -> str:
        return " ".join(rng.choices(WORDS, k=words))

    rows = [(i, f"{plain(15)} you {insult(i)} {plain(5)}" if i % 2 else plain(22), i % 2) for i in range(600)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    unseen = {1: ("you blorgface " + plain(9), True), 2: ("you blorgfase " + plain(9), True),
              3: (plain(30), False), 4: ("", False)}
    found = toxicity.score_toxicity(spark.createDataFrame([(i, t) for i, (t, _) in unseen.items()], "doc_id long, text string"), model)
    assert {r.doc_id: r.score >= 0.5 for r in found.collect()} == {i: toxic for i, (_, toxic) in unseen.items()}


def test_fixed_secret_patterns_match_plain_searches(corpus):
    # All credentials here are made up for this test.
    texts = ["", None, 'Password = "hunter2hunter2" and token:abc', "AKIA" + "Q7" * 9 + " AKIASHORT", "x" + "0123456789abcdef" * 2,
             "api_key: " + "deadbeef" * 4, "secretsecret: =abcdef, passwd=" + "A" * 40 + " TOKEN =x1y2z3"]
    patterns = {"assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    accepted = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    rows = secrets.find_secrets(corpus(texts)).withColumn("spans", F.expr("filter(spans, s -> s.kind != 'format')")).collect()
    for row in rows:
        expected = [(m.start(), list(patterns).index(kind), kind, m.end()) for kind, pattern in patterns.items()
                    for m in re.finditer(pattern, texts[row.doc_id] or "") if accepted[kind](m)]
        assert [(s.kind, s.start, s.end) for s in row.spans] == [(kind, start, end) for start, _, kind, end in sorted(expected)]


def test_learned_formats_leave_ordinary_words_alone(corpus):
    rng = random.Random(2)

    def key() -> str:  # made up for this test
        return "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))

    texts = [f"{passage(i, 20)} {key()} {passage(i + 1, 9)}-{passage(i, 1)}-{passage(i + 2, 1)}" for i in range(300)]
    rows = secrets.find_secrets(corpus(texts)).collect()
    assert all([s.kind for s in r.spans].count("access") == 1 for r in rows)
    assert sum(s.kind == "format" for r in rows for s in r.spans) <= 3


def test_bare_keys_among_ordinary_strings_are_found(corpus):
    rng = random.Random(4)

    def key(prefix: str) -> str:  # made up for this test
        return prefix + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))

    bare = {i: key("ASIA") for i in range(0, 400, 20)}  # one in twenty of the strings that no pattern claims
    texts = [f"{passage(i, 9)} {key('AKIA')} {bare.get(i) or '-'.join(rng.choices(WORDS, k=4))}" for i in range(400)]
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "format"]
             for r in secrets.find_secrets(corpus(texts)).collect()}
    assert sum(found[i] == [value] for i, value in bare.items()) >= 0.8 * len(bare)
    assert sum(len(found[i]) for i in found.keys() - bare.keys()) <= 3


def test_rare_kinds_of_credentials_are_learned_beside_frequent_ones(corpus):
    rng = random.Random(5)

    def key(prefix: str) -> str:  # made up for this test, like the hashes below
        return prefix + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))

    texts = [" ".join(f"{rng.getrandbits(128):032x}" for _ in range(100)) for _ in range(40)]
    texts += [f"{key('AKIA')} {'-'.join(rng.choices(WORDS, k=4))}" for _ in range(60)]
    formats = secrets.learn_formats(corpus(texts), sample=400)
    assert sum(formats.fits(key("ASIA")) for _ in range(100)) >= 80


def test_sample_of_strings_is_cut_before_it_is_brought_together(corpus):
    strings = secrets.sample_strings(corpus([passage(1, 9)]), 3000)
    assert strings._jdf.queryExecution().executedPlan().toString().count("WindowGroupLimit") == 2
