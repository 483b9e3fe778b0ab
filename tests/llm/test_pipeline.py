"""All pipeline stages on a small corpus with planted copies and leaks; made up for the test."""

import random

import corpus_pipeline

WORDS = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in "nrst"]


def prose(rng, size):
    return "\n".join(" ".join(rng.choices(WORDS, k=10)) + "." for _ in range(size // 10))


def test_pipeline_drops_copies_leaks_and_junk(spark, scratch):
    rng = random.Random(12)
    items = [prose(rng, 40).replace("\n", " ") for _ in range(5)]
    rows = [(i, prose(rng, 200), "ab"[i % 2]) for i in range(300)]
    rows += [(1000 + i, "".join(rng.choices("#$%{}<>;=0123456789 ", k=900)), "a") for i in range(60)]
    rows += [(2000 + i, rows[i][1], "copies") for i in range(20)]
    edited = [(3000 + i, rows[i][1].replace("\n", " ").split(), "b") for i in range(40, 50)]
    rows += [(i, " ".join([*words[:100], "changed", *words[101:]]), source) for i, words, source in edited]
    rows += [(4000 + i, f"{prose(rng, 60)}\n{item}\n{prose(rng, 60)}", "a") for i, item in enumerate(items)]
    rows += [(5000, None, None), (5001, "", "b")]
    docs = spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 1000), 0) for i, *_ in rows if i < 2000 and i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    mixed = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert len(corpus_pipeline.STAGES) == 5 and all(r.text.strip() and r.copies > 0 for r in mixed.values())
    junk, copies, near, leaks = ({i for i in mixed if low <= i < low + 1000} for low in (1000, 2000, 3000, 4000))
    assert not junk and not copies and not near and not leaks
    assert len({i for i in mixed if i < 300}) > 200
