"""Spelling variants against comparisons of all pairs, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from sanitas.llm import spelling


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def forms(counts):
    found = {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        best = others[0] if others and -others[0][0] >= 10 * n else None
        found[word] = (best[1] if best else None, n, len(others), -best[0] if best else None)

    def root(word):
        return root(found[word][0]) if found[word][0] else word

    return {word: (form, root(word), n, n_near, form_n) for word, (form, n, n_near, form_n) in found.items()}


def edited(rng, word):
    i, letter = rng.randrange(max(len(word), 1)), rng.choice("aeénstz÷")
    return rng.choice([word[:i] + word[i + 1:], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1:]])


@pytest.mark.parametrize("shard_words", [20, 50_000])
def test_near_words_equal_all_pairs(spark, shard_words):
    rng = random.Random(2)
    words = {"".join(rng.choices("aeinstéü", k=rng.randint(1, 9))) for _ in range(60)} | {"b" * 300, "b" * 299}
    for _ in range(3):
        words |= {edited(rng, word) for word in sorted(words)}
    words.discard("")
    rows = spark.createDataFrame([(word, i) for i, word in enumerate(sorted(words))], "word string, n long")
    found = [(r.word, r.near) for r in spelling.near_words(rows, shard_words).collect()]
    assert sorted(found) == sorted((a, b) for a in words for b in words if a != b and near(a, b))


def test_forms_of_whole_texts(spark):
    rng, rows = random.Random(4), []
    base = ["".join(rng.choices("aeinstéü", k=9)) for _ in range(12)]
    for i in range(40):
        words = [w for k, word in enumerate(base) for w in [word.upper() if k % 2 else word] * (2 * k * k)]
        words += [edited(rng, rng.choice(base)) for _ in range(60)]
        rows.append((i, "s", " 1,".join(words)))
    rows += [(90, "s", None), (91, None, ""), (92, "s", "short 123"), (93, "s", base[0] * 4_000)]
    # A chain: the rarest word leads to the commonest by way of the middle one.
    rows += [(94, "s", "aaaaaaaaa " * 2_000 + "aaaaaaaab " * 150 + "aaaaaaabb " * 10)]
    counts = Counter()
    for _, _, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(c.lower() if "A" <= c <= "Z" else c for c in run)] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    docs = spark.createDataFrame(rows, "doc_id long, word string, text string")
    found = spelling.spelling_variants(spelling.letter_runs(docs))
    assert {r.word: tuple(r)[1:] for r in found.collect()} == forms(counts)
    assert any(form and form != root for form, root, *_ in forms(counts).values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.letter_runs(docs)).collect() == []
