"""Corpus operators against brute force on small made-up texts, odd rows included."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sanitas.llm import decontamination, exact_dedup, language_id, line_dedup, near_dedup, passage_dedup, quality, source_mixing
from sanitas.llm.components import components
from sanitas.llm.packing import packed, unpacked
from sanitas.llm.segments import segments
from sanitas.llm.transcripts import ROLES, fit_roles, format_transcripts
from sanitas.llm.url_lists import judge_captures

WORDS = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in "nrst"]
ODD = [(900, None), (901, ""), (902, " \t\n "), (903, "word")]


def text(seed, size):
    return " ".join(random.Random(seed).choices(WORDS, k=size))


def docs(spark, rows):
    """Documents with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "s", "x") for i, t in rows], "doc_id long, text string, source string, size string")


def test_segments_equal_split(spark):
    texts = ["a B  c", None, "", "é b\n\nb", "x" * 200_000 + " b"]
    found = segments(pa.array(texts), lower=True)
    words = [w for t in texts for w in (t or "").lower().split()]
    assert len(found.hashes) == len(words)
    assert len(set(found.hashes.tolist())) == len(set(words))


def test_exact_groups_survive_hash_collisions(spark):
    rows = [(1, "a b"), (2, "a  b"), (3, "c"), (4, "a\tb"), *ODD]
    found = exact_dedup.exact_groups(docs(spark, rows), content_hash=lambda body: F.lit("same"))
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found.collect()} == {
        1: (1, 3), 2: (1, 3), 4: (1, 3), 3: (3, 1), 900: (900, 2), 901: (900, 2), 902: (902, 1), 903: (903, 1)}


def test_near_duplicates_equal_all_pairs(spark):
    rng, rows = random.Random(5), list(ODD)
    for group in range(12):
        base = text(group, 60).split()
        for copy in range(6):
            words = base[:]
            for _ in range(copy):
                words[rng.randrange(60)] = rng.choice(WORDS)
            rows.append((group * 10 + copy, " ".join(words)))
    sets = {i: {tuple(w[k:k + 2]) for k in range(max(len(w) - 1, 1))} if (w := (t or "").split()) else set() for i, t in rows}
    parent = {i: i for i in sets}
    for _ in rows:
        for a, b in combinations(sorted(sets), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                parent[a] = parent[b] = min(parent[a], parent[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicate_groups(docs(spark, rows), width=2).collect()}
    assert found == {i: (len(sets[i]), parent[i]) for i in sets}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 200)], "a long, b long")
    assert {r.node: r.component for r in components(edges).collect()} == {**{i: 0 for i in range(61)}, 100: 100, 200: 100}


def test_common_lines_leave_the_later_document(spark):
    shared, own = text(1, 12), text(2, 12)
    rows = [(1, f"{shared}\n{own}"), (2, f"{text(3, 12)}\n\n{shared}"), (3, f"{own}\nend"), *ODD]
    found = {r.doc_id: r.text for r in line_dedup.drop_common_lines(docs(spark, rows)).collect()}
    assert found == dict(rows) | {2: f"{text(3, 12)}\n", 3: "end"}


def test_common_blocks_leave_whatever_their_lines_first_stood_in(spark):
    short, long = [f"line {i} of a block" for i in range(4)], [text(20 + i, 12) for i in range(3)]
    rows = [(i, f"{line}\n{text(30 + i, 12)}") for i, line in enumerate(short)]
    rows += [(10, "\n".join(short)), (11, "\n".join([text(40, 12), *short, "own end"]))]
    rows += [(20, "\n".join(long)), (21, "\n".join([*long[::-1], "tail"])), (22, "\n".join([*long[::-1], "tail"]))]
    found = {r.doc_id: r.text for r in line_dedup.drop_common_lines(docs(spark, rows)).collect()}
    assert found == dict(rows) | {11: f"{text(40, 12)}\nown end", 21: "tail", 22: ""}


def test_shared_passages_with_edits(spark):
    passage = text(4, 60).split()
    edited = passage[:20] + ["new"] + passage[21:]
    rows = [(1, text(5, 30) + " " + " ".join(passage)), (2, " ".join(edited) + " " + text(6, 30)), (3, text(7, 90)), *ODD]
    (found,) = passage_dedup.shared_passages(docs(spark, rows)).collect()
    assert (found.doc_id, found.source_doc_id, found.start_word, found.end_word, found.edits) == (2, 1, 0, 60, 1)


def changed(words, places):
    return [f"new{i}" if i in places else word for i, word in enumerate(words)]


def test_passages_with_many_edits_are_found(spark):
    rows, number = [], 0
    for size in (40, 60, 100):
        for percent in (5, 10, 15, 20):
            for turn in range(5):
                passage = text(1000 + number, size).split()
                places = random.Random(number).sample(range(1, size - 1), size * percent // 100)
                rows.append((number, f"{text(2000 + number, 50)} {' '.join(passage)}"))
                rows.append((number + 5000, f"{' '.join(changed(passage, places))} {text(3000 + number, 50)}"))
                number += 1
    regular = text(8, 80).split()
    rows += [(4000, " ".join(regular)), (9000, " ".join(changed(regular, range(7, 80, 8))))]
    found = {(r.source_doc_id, r.doc_id) for r in passage_dedup.shared_passages(docs(spark, rows)).collect()}
    assert (4000, 9000) in found
    assert len(found & {(i, i + 5000) for i in range(number)}) >= 0.95 * number


def test_passages_are_found_whatever_their_parts_first_stood_in(spark):
    passage = text(9, 60).split()
    rows = [(1, " ".join(passage[:35])), (2, " ".join(passage[25:])), (3, f"{text(10, 50)} {' '.join(passage)}"), (4, " ".join(passage)), *ODD]
    (found,) = passage_dedup.shared_passages(docs(spark, rows)).collect()
    assert (found.doc_id, found.source_doc_id, found.start_word, found.end_word, found.edits) == (4, 3, 0, 60, 0)


def test_own_text_between_shared_passages_separates_them():
    words = np.random.default_rng(3).integers(0, 1 << 32, 2000).astype(np.uint32)
    for size in (100, 500):
        head, foot = words[:size], words[size : size + 100]
        here, there = (np.concatenate([head, words[at : at + 100], foot]) for at in (1000, 1200))
        found = passage_dedup.shared_spans(here, there, 40, 80)
        assert sorted(found) == [(0, size, 0, size, 0), (size + 100, size + 200, size + 100, size + 200, 0)]


def test_texts_that_share_too_few_words_are_not_aligned(monkeypatch):
    words = np.random.default_rng(4).integers(0, 1 << 32, 2000).astype(np.uint32)
    here, there = (np.concatenate([words[at : at + 300], words[:20], words[at + 300 : at + 600]]) for at in (100, 1000))
    monkeypatch.setattr(passage_dedup, "align", lambda *_: pytest.fail("aligned"))
    assert passage_dedup.shared_spans(here, there, 40, 80) == []


def test_equal_words_have_the_fewest_edits():
    rng = np.random.default_rng(5)
    for _ in range(200):
        left, right = (rng.integers(0, 9, rng.integers(1, 80)).astype(np.uint32) for _ in range(2))
        costs = np.add.outer(np.arange(len(left) + 1), np.arange(len(right) + 1))
        for i, j in np.ndindex(len(left), len(right)):
            costs[i + 1, j + 1] = min(costs[i, j] + (left[i] != right[j]), costs[i, j + 1] + 1, costs[i + 1, j] + 1)
        found = [(0, 0, 0), *passage_dedup.equal_words(left, right), (len(left), len(right), 0)]
        edits = sum(max(c - a - n, d - b - n) for (a, b, n), (c, d, _) in zip(found, found[1:]))
        assert all(left[a] == right[b] for a, b, n in found if n) and edits == costs[-1, -1]


def test_packed_entries_return_whole():
    rng = np.random.default_rng(6)
    buckets, values = rng.integers(0, 5, 1000), rng.integers(-(1 << 62), 1 << 62, 1000)
    rows = pa.Table.from_batches([packed(buckets[part], {"v": values[part]}) for part in (slice(0, 700), slice(700, 1000), slice(0, 0))])
    for row in set(buckets.tolist()):
        chosen = rows.filter(pa.array([b == row for b in rows.column("bucket").to_pylist()]))
        assert unpacked(chosen, "v", np.int64).tolist() == values[buckets == row].tolist()


def test_leaks_with_edits_are_found(spark):
    items = [(i, text(100 + i, 30)) for i in range(20)]
    leaked = [(i, text(i, 40) + " " + " ".join(item.split()[:10] + ["new"] + item.split()[11:]) + " tail") for i, item in items]
    benchmark = spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string")
    found = decontamination.benchmark_leaks(docs(spark, [*leaked, (50, text(50, 200)), *ODD]), benchmark).collect()
    assert all(r.doc_id == r.item_id and r.edits == 1 for r in found)
    assert len(found) >= 18


def test_leaks_with_changed_or_missing_openings_are_found(spark):
    items = [(i, text(200 + i, 30)) for i in range(20)]
    openings = [lambda w: changed(w, (1, 3)), lambda w: w[5:], lambda w: changed(w, range(5)), lambda w: changed(w, range(4, 30, 5))]
    rows = [(100 * k + i, f"{text(i, 40)} {' '.join(edit(item.split()))} tail") for k, edit in enumerate(openings) for i, item in items]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_leaks(docs(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(doc_id, doc_id % 100) for doc_id, _ in rows}


def test_short_items_are_found_unchanged_only(spark):
    benchmark = spark.createDataFrame([(1, "Who was first"), (2, "why"), (3, "one two three four five six seven")], "item_id long, text string")
    rows = [(1, "so who WAS first then"), (2, "who was the first"), (3, "why one two three four five six"), (4, "one two three four five six seven"), *ODD]
    found = decontamination.benchmark_leaks(docs(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word, r.end_word) for r in found) == [(1, 1, 1, 4), (3, 2, 0, 1), (4, 3, 0, 7)]


def test_nearest_span_equals_dynamic_programming():
    rng = np.random.default_rng(2)
    for _ in range(40):
        item, words = rng.integers(0, 4, 6), rng.integers(0, 4, 15)
        cost = np.zeros((7, 16), int)
        cost[:, 0] = range(7)
        for i in range(1, 7):
            for j in range(1, 16):
                cost[i, j] = min(cost[i - 1, j] + 1, cost[i, j - 1] + 1, cost[i - 1, j - 1] + (item[i - 1] != words[j - 1]))
        assert decontamination.nearest_span(item, words)[0] == cost[6].min()


def test_mix_meets_targets(spark):
    rows = [(i, text(i, 20), source, 1) for i, source in enumerate(["a"] * 300 + ["b"] * 60 + [None] * 40)]
    table = spark.createDataFrame([*rows, (999, None, "a", 1)], "doc_id long, text string, source string, target int")
    found = source_mixing.fair_queue_mix(table, bucket_rows=50).join(table.select("doc_id", "source"), "doc_id").collect()
    taken = {s: (sum(r.taken for r in found if r.source == s), next(r.target for r in found if r.source == s)) for s in ("a", "b", None)}
    assert taken["b"] == (2400, 2400.0) and taken[None] == (1600, 1600.0)
    assert taken["a"][1] == 8000.0 and abs(taken["a"][0] - 8000) <= 20
    assert max(r.taken for r in found) <= 40


def test_languages_and_quality_are_learned(spark):
    """Made-up languages over different letters; made-up junk is shouted."""
    spoken = [(i, text(i, 30) if i % 2 else text(i, 30).translate(str.maketrans("aeiou", "yywww")), "x" if i % 2 else "y") for i in range(80)]
    table = spark.createDataFrame(spoken, "doc_id long, text string, lang string")
    model = language_id.language_prototypes(table.where("doc_id < 40"))
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs(spark, [r[:2] for r in spoken] + ODD[:3]), model).collect()}
    assert found == {i: lang for i, _, lang in spoken} | {900: "und", 901: "und", 902: "und"}
    judged = docs(spark, [(i, text(i, 200).upper() if i % 4 == 0 else text(i, 200)) for i in range(120)] + ODD)
    labels = spark.range(80).selectExpr("id as doc_id", "int(id % 4 > 0) as quality")
    kept = {r.doc_id for r in quality.keep_quality(judged, quality.fit_quality(judged, labels)).collect()}
    assert kept - {900, 901, 902, 903} == {i for i in range(120) if i % 4}


def test_captures_follow_the_list_of_their_day(spark):
    events = spark.createDataFrame(
        [("l", "bad.com", "add", "2024-01-10"), ("l", "bad.com", "remove", "2024-02-10"), (None, "x.com", "add", "2024-01-01")],
        "list_name string, domain string, action string, at string").withColumn("at", F.to_timestamp("at"))
    captures = spark.createDataFrame(
        [(1, "http://a.Bad.com/x", "2024-01-09"), (2, "http://a.Bad.com/x", "2024-01-10"), (3, "http://bad.com:80", "2024-02-10"),
         (4, "http://notbad.com", "2024-01-15"), (5, None, "2024-01-15"), (6, "http://bad.com", None)],
        "page_id long, url string, fetched_at string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    assert {r.page_id for r in judge_captures(captures, events).where("not allowed").collect()} == {2}


def test_roles_are_recovered_without_markers(spark):
    """Made-up transcripts in which the second answer lacks its marker."""
    plain = [(i, f"User: {text(i, 5)}?\n\nAI: {text(i, 9)}\n\nQ: {text(i, 4)}?\n\n{text(i, 8)}", ["user", "assistant"] * 2) for i in range(30)]
    table = spark.createDataFrame([*plain, (99, None, None)], "conv_id long, text string, line_roles array<string>")
    found = {r.conv_id: r for r in format_transcripts(table, fit_roles(table)).collect()}
    assert all(found[i].line_roles == roles for i, _, roles in plain)
    assert found[99].formatted == "" and found[0].formatted.startswith("<|user|>\n") and set(ROLES) > set(found[0].roles)


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_groups, near_dedup.near_duplicate_groups, line_dedup.drop_common_lines, passage_dedup.shared_passages,
    source_mixing.fair_queue_mix, lambda d: language_id.identify_languages(d, {}), lambda d: quality.keep_quality(d, None)])
def test_empty_table(spark, operator):
    assert operator(docs(spark, [(1, "a")]).where("false")).count() == 0
