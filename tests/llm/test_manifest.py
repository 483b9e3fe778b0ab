"""The Merkle manifest against a plain Python one, on rows made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sanitas.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """Root of ``nodes`` and, for each, its siblings level by level (lists of runs)."""
    ways, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, holders = [], []
        for start in range(0, len(nodes), 3):
            run = nodes[start:start + 3]
            for k, held in enumerate(owners[start:start + 3]):
                for i in held:
                    ways[i].append((run[:k], run[k + 1:]))
            above.append(digest("".join(run)))
            holders.append([i for held in owners[start:start + 3] for i in held])
        nodes, owners = above, holders
    return nodes[0], ways


def expected(rows, changed):
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((leaf(r, r["text"]), i) for i, r in enumerate(rows) if r["source"] == s) for s in sources]
    groups = [sorted(g, key=lambda x: (rows[x[1]]["doc_id"], x[0])) for g in groups]
    trees = [tree([x for x, _ in g]) for g in groups]
    root, upper = tree([t[0] for t in trees])
    found = []
    for g, (subroot, ways), rest in zip(groups, trees, upper):
        for (own, i), way in zip(g, ways):
            folded, way = leaf(rows[i], changed(rows[i])), way + rest
            for before, after in way:
                folded = digest("".join([*before, folded, *after]))
            proof = digest("".join(x for before, after in way for x in [*before, *after]))
            found.append((rows[i]["doc_id"], own, subroot, root, proof, folded, folded == root))
    return sorted(found)


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, size string"


def row(i, source, text="a\nb", lang="en"):
    return {"doc_id": i, "source": source, "lang": lang, "n_chars": 3, "text": text, "tree": 7, "size": "x"}


CASES = {
    "one row": [row(5, None)],
    "lone sources": [row(5, None), row(6, ""), row(7, "é"), row(8, "z")],
    "many rows": [row(i, "abé"[i % 7 % 3], f"{i}\n{i}" if i % 5 else None, None if i % 3 else "pt") for i in range(1, 140)]
    + [row(200, None, ""), row(201, None, "x" * 300_000 + "\n"), row(202, "é"), row(202, "é"), row(202, "é", "other")],
}


@pytest.mark.parametrize("upper_nodes", [0, 12, 50_000])
@pytest.mark.parametrize("case", CASES)
def test_manifest_equals_plain_version(spark, monkeypatch, case, upper_nodes):
    rows = CASES[case]
    climb = manifest.climb
    monkeypatch.setattr(manifest, "climb", lambda built, claim: climb(built, claim, upper_nodes))
    docs = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA).repartition(3)
    found = manifest.proofs(docs, F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text")))
    wanted = expected(rows, lambda r: r["text"].replace("\n", "") if r["text"] and r["doc_id"] % 2 == 0 else r["text"])
    assert sorted(map(tuple, found.collect())) == wanted


def test_empty_table(spark):
    assert manifest.proofs(spark.createDataFrame([], SCHEMA), F.col("text")).collect() == []
