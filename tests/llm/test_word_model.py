"""Language-model scores against a plain version, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sanitas.llm import word_model

SCHEMA = "doc_id long, n long, word string, text string"


def tokens(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words] + ["\n"]


def corpus(seed, size):
    """Texts in which the word before tells much about the next one."""
    rng, rows = random.Random(seed), []
    for i in range(size):
        word, text = "a0", []
        for _ in range(rng.randint(1, 60)):
            word = f"{'abc'[('abc'.index(word[0]) + (rng.random() < 0.9)) % 3]}{int(rng.expovariate(0.2))}"
            text.append(word.upper() if rng.random() < 0.1 else word)
        rows.append((seed * 1000 + i, 5, "x", rng.choice([" ", "\n", "\t\v"]).join(text)))
    return rows


ODD = [(1, 5, "x", None), (2, 5, "x", ""), (3, 5, "x", " \n "), (4, 5, None, "É é\x1cA"), (4, 5, None, "É é\x1cA"), (6, 5, "x", "b1 " * 90_000)]


@pytest.mark.parametrize("common", [(100_000, 500_000), (60, 80), (1, 1)])
def test_scores_equal_plain_version(spark, common):
    rows, others = corpus(3, 120), corpus(4, 30) + ODD
    model = word_model.fit_words(spark.createDataFrame(rows, SCHEMA), *common)
    found = sorted(map(tuple, word_model.score_texts(spark.createDataFrame(others, SCHEMA), model).collect()))

    texts = [tokens(r[3]) for r in rows]
    count = Counter(t for text in texts for t in text)
    total, distinct = sum(count.values()), len(count)
    pairs = Counter((a, b) for text in texts for a, b in zip(["\n", *text], text))
    after = Counter()
    for (a, _), n in pairs.items():
        after[a] += n
    weight = {a: model.context_weight[int(math.log2(n))] for a, n in after.items()}

    def estimate(a, b):
        w = weight.get(a, 0.0)
        return w * pairs.get((a, b), 0) / max(after[a], 1) + (1 - w) * model.word_estimate(count[b])

    wanted = []
    for i, _, _, text in others:
        text = tokens(text)
        base = sum(math.log10((count[t] + 1) / (total + distinct + 1)) for t in text)
        score = sum(math.log10(estimate(a, b)) for a, b in zip(["\n", *text], text))
        wanted.append((i, len(text), sum(count[t] > 0 for t in text), total, pytest.approx(base), pytest.approx(score)))
    assert [tuple(f) for f in found] == sorted(wanted, key=lambda r: r[0])
    for a in [*after, "never seen"]:
        assert sum(estimate(a, b) for b in count) + estimate(a, "never seen") == pytest.approx(1)
    held_out = [f for f in found if f[0] >= 4000]
    gain = sum(f[5] - f[4] for f in held_out) / sum(f[1] for f in held_out)
    assert gain > 0.1


def test_rare_pairs_have_an_estimate(spark):
    """Words that seldom occur, but then together, are likelier together than apart."""
    rows = [(i, 5, "x", "a b " * 50_000) for i in range(12)] + [(20 + i, 5, "x", f"u{i % 40} v{i % 40}") for i in range(320)]
    model = word_model.fit_words(spark.createDataFrame(rows, SCHEMA))
    others = spark.createDataFrame([(1, 5, "x", "u7 v7"), (2, 5, "x", "u7 v8")], SCHEMA)
    together, apart = (row.score for row in word_model.score_texts(others, model).orderBy("doc_id").collect())
    assert together > apart + 0.1


def test_weight_is_the_likeliest():
    rng = np.random.default_rng(1)
    ratio, held = rng.exponential(3, 50), rng.integers(0, 9, 50).astype(float)

    def likelihood(w):
        return (held * np.log(w * ratio + 1 - w)).sum() + 20 * np.log(1 - w)

    best = word_model.mixture_weight(ratio, held, missed=20)
    assert likelihood(best) >= max(likelihood(w) for w in np.linspace(0.001, 0.999, 999)) - 1e-6


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = word_model.fit_words(empty)
    assert word_model.score_texts(empty, model).collect() == []
    (row,) = word_model.score_texts(spark.createDataFrame([(1, 1, "x", "a")], SCHEMA), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (2, 0, 0, 0)
