"""Source mixing against a plain queue, with sources and tables that hold no words; made up for the test."""

import random
import re

import pytest

from sanitas.llm import source_mixing

SCHEMA = "doc_id long, text string, source string, row string, target string"


def targets(sizes, share=1.5, most=2):
    """Fill the sources by weight; what one cannot take is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    budget, open_, found = share * sum(sizes.values()), list(order), {}
    while open_:
        level = (budget - sum(found.values())) / sum(weight[s] for s in open_)
        full = [s for s in open_ if level * weight[s] >= most * sizes[s]]
        found |= {s: float(most * sizes[s]) for s in full} if full else {s: level * weight[s] for s in open_}
        open_ = [s for s in open_ if s not in found]
    return found


def test_targets_are_met(spark):
    rng, rows = random.Random(6), []
    for i in range(600):
        source = rng.choice(["a", "a", "a", "b", "c", None, "empty"])
        text = rng.choice([None, "", " \n"]) if source == "empty" else "w " * rng.randint(0, 30)
        rows.append((i, text, source, "x", "y"))
    rows += [rows[0], rows[0]]
    sizes, of = {}, {}
    for i, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        of[i] = source
    found = source_mixing.fair_queue_mix(spark.createDataFrame(rows, SCHEMA), bucket_rows=50).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    wanted, taken = targets(sizes), dict.fromkeys(sizes, 0)
    for r in found:
        source = of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(wanted[source]) and r.taken <= 2 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - wanted[s]) <= 60 for s in sizes)


@pytest.mark.parametrize("rows", [[], [(1, None, "a", "", ""), (2, "", None, "", ""), (2, "", None, "", "")]])
def test_tables_without_words(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r)[1:4] for r in source_mixing.fair_queue_mix(docs).collect()] == [(0, 0, 0.0)] * len(rows)
    assert source_mixing.mix_sources(docs).collect() == []
