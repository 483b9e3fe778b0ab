"""Ordered rules against a one-rule-at-a-time Python walk."""

import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from sanitas.operators import rules as R
from sanitas.sources.raw import FACILITIES, LOCALITIES, RULES

MUN = 999002
NAMES = ["A", "B", "C", "a", " A", "D", None, ""]
NUMBERS = ["1", "2", None, ""]


def brute_force(rows, rules):
    """Run every update rule as its own statement in seq order, then the deletes."""
    rows = [list(r) for r in rows]
    for seq, mun, frm, qual, to, acao in sorted(rules):
        if acao != "update":
            continue
        for r in rows:
            in_scope = r[0] is not None and r[0].startswith(str(mun))
            if in_scope and r[10] == frm and (qual is None or qual == r[5]):
                r[10] = to
    deletes = {(m, f) for _, m, f, _, _, a in rules if a == "delete"}
    return [r for r in rows if not (r[0] is not None and r[0].startswith(str(MUN)) and (MUN, r[10]) in deletes)]


def registry(names_numbers):
    out = []
    for i, (name, number) in enumerate(names_numbers):
        code = f"{MUN}{i:07d}" if i % 5 else f"777777{i:07d}"
        out.append((code, f"{i:07d}", "R", None, None, number, None, None, Decimal("0"), Decimal("0"),
                    name, "T", "P", "Sim", None))
    out.append((None, "0", "R", None, None, "1", None, None, None, None, "A", None, None, None, None))
    return out


def localities(spark):
    return spark.createDataFrame([(1, MUN, "M", "R1", "D", "A", None, None, None)], LOCALITIES)


rule_strategy = st.lists(
    st.tuples(st.sampled_from(NAMES[:6]), st.sampled_from(["1", "2", None]), st.sampled_from(NAMES[:6]),
              st.sampled_from(["update", "update", "update", "delete"])),
    min_size=1, max_size=8,
)


@settings(max_examples=12, deadline=None)
@given(rule_list=rule_strategy, seed=st.integers(0, 10_000))
def test_cleanse_equals_one_rule_at_a_time(spark, rule_list, seed):
    rng = random.Random(seed)
    rows = registry([(rng.choice(NAMES), rng.choice(NUMBERS)) for _ in range(25)])
    rules = [(i + 1, MUN, frm, qual if acao == "update" else None, to if acao == "update" else None, acao)
             for i, (frm, qual, to, acao) in enumerate(rule_list)]
    got = R.cleanse(spark.createDataFrame(rows, FACILITIES), localities(spark), spark.createDataFrame(rules, RULES))
    got_rows = sorted((r.co_cnes, r.no_bairro) for r in got.collect())
    want = sorted((r[1], r[10]) for r in brute_force(rows, rules))
    assert got_rows == want


def test_chain_order_matters(spark):
    rows = registry([("A", "1"), ("B", "1")])
    forward = [(1, MUN, "A", None, "B", "update"), (2, MUN, "B", None, "C", "update")]
    backward = [(1, MUN, "B", None, "C", "update"), (2, MUN, "A", None, "B", "update")]
    fac, loc = spark.createDataFrame(rows, FACILITIES), localities(spark)
    f = {r.co_cnes: r.no_bairro for r in R.cleanse(fac, loc, spark.createDataFrame(forward, RULES)).collect()}
    b = {r.co_cnes: r.no_bairro for r in R.cleanse(fac, loc, spark.createDataFrame(backward, RULES)).collect()}
    assert f["0000001"] == "C" and b["0000001"] == "C"
    assert f["0000000"] is not None
    assert f["0000000"] == "A"  # out of scope (prefix 777777)


def test_cycles_end(spark):
    rules = [(1, MUN, "A", None, "B", "update"), (2, MUN, "B", None, "A", "update"), (3, MUN, "A", None, "B", "update")]
    chains = {(r.from_value, r.qualifier): (r.final_value, r.hops) for r in R.rule_chains(spark.createDataFrame(rules, RULES)).collect()}
    assert chains[("A", None)] == ("B", 3)
    assert chains[("B", None)] == ("B", 2)  # B -> A (seq 2) -> B (seq 3)


def test_rule_hits_count_rows(spark):
    rows = registry([("A", "1"), ("A", "1"), ("B", "2"), ("Z", "1")])
    rules = [(1, MUN, "A", None, "B", "update"), (2, MUN, "B", "2", "C", "update"), (3, MUN, "B", None, "Z", "update"),
             (4, MUN, "Z", None, None, "delete"), (5, MUN, "Q", None, "A", "update")]
    hits = {r.seq: r.n_rows for r in R.rule_hits(spark.createDataFrame(rows, FACILITIES), localities(spark),
                                                 spark.createDataFrame(rules, RULES)).collect()}
    # rows 1 and 2 are in scope (index 0 is out of scope): A->B->Z, B(2)->C, Z deleted.
    assert hits == {1: 1, 2: 1, 3: 1, 4: 2, 5: 0}
