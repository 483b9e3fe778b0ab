"""Languages are told apart in any script.  The languages are made up for the test."""

import random

import numpy as np

from sanitas.llm import language_id

SCHEMA = "doc_id long, text string, lang string, score string"


def test_scripts_with_many_letters(spark):
    """Two languages whose letters lie 100 code points apart, and one over thousands of letters."""
    rng = random.Random(9)
    scripts = {"near": range(0x4E00, 0x4E14), "next": range(0x4E64, 0x4E78), "vast": range(0x5000, 0x9000, 3), "greek": range(0x3B1, 0x3C9)}
    rows = [
        (1000 * k + i, "".join(" " if rng.random() < 0.2 else chr(rng.choice(letters)) for _ in range(400)), name, "x")
        for k, (name, letters) in enumerate(scripts.items()) for i in range(40)
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    prototypes = language_id.language_prototypes(table.where("doc_id % 2 = 0"))
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(table, prototypes).collect()}
    held = [(found[i], name) for i, _, name, _ in rows if i % 2 and name != "vast"]
    assert all(guess == name for guess, name in held) and len(held) == 60


def test_equal_scores_and_repeated_rows(spark):
    same = np.ones(language_id.DIMENSIONS, np.float32) / language_id.DIMENSIONS**0.5
    rows = spark.createDataFrame([(1, "abc", None, "x")] * 2 + [(2, "12 3", None, "x"), (3, "abc " * 500_000, None, "x")], SCHEMA)
    found = language_id.identify_languages(rows, {"a": same, "b": same}).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [(1, "a"), (1, "a"), (2, "und"), (3, "a")]
