"""Ordered correction rules for neighbourhood names.

A rule table holds ``(seq, municipio_cod_correios, from_value, qualifier,
to_value, acao)``.  Within a municipality, update rules run in ascending
``seq``: a rule fires on a row when its name equals ``from_value`` exactly and
the qualifier is NULL or equals the street number exactly; firing sets the name
to ``to_value`` and only rules with a higher ``seq`` see the new value.  Delete
rules then remove rows whose final name is listed.

Instead of one pass over the registry per rule, the chains are resolved on the
small set of distinct (municipality, name, street-number case) states that can
fire at all, by an iterative join with the rule table.  Each round
advances every state by its next firing rule; chains only follow increasing
``seq``, so the loop ends after at most the longest chain.  The resolved states
are then stored and joined back onto the registry once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanitas.operators.scope import MUNICIPALITY, with_municipality
from sanitas.sources.store import shared_scratch

UPDATE = "update"
DELETE = "delete"

# Rule steps chained before the states are stored.
_STEPS_PER_PASS = 4


def update_rules(rules: DataFrame) -> DataFrame:
    return rules.where(F.col("acao") == UPDATE)


def delete_rules(rules: DataFrame) -> DataFrame:
    return rules.where(F.col("acao") == DELETE)


def _rule_lookup(rules: DataFrame) -> DataFrame:
    """Update rules grouped by (municipality, from_value), each group an array
    of (seq, qualifier, to_value) sorted by seq."""
    return update_rules(rules).groupBy(
        F.col("municipio_cod_correios").cast("bigint").alias("_r_mun"), F.col("from_value").alias("_r_from")
    ).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("seq").cast("bigint").alias("seq"),
                    F.col("qualifier").alias("qualifier"),
                    F.col("to_value").alias("to_value"),
                )
            )
        ).alias("_cands")
    )


def _advance(cur: DataFrame, lookup: DataFrame, payload: list[str]) -> DataFrame:
    """One firing step for every state: the lowest-seq rule above the last
    fired one whose name and qualifier match.  With a rule table small enough to
    broadcast, several steps pipeline in one stage."""
    joined = cur.join(lookup, (F.col(MUNICIPALITY) == F.col("_r_mun")) & (F.col("_value") == F.col("_r_from")), "left")
    # The next rule is computed in its own projection: in a single select a
    # lambda would resolve ``_last`` to the new alias of the same name.
    with_next = joined.withColumn(
        "_next",
        F.get(
            F.filter(
                F.col("_cands"),
                lambda c: (c["seq"] > F.col("_last")) & (c["qualifier"].isNull() | (c["qualifier"] == F.col("_qcase"))),
            ),
            0,
        ),
    )
    moved = F.col("_next").isNotNull()
    return with_next.select(
        *payload,
        F.when(moved, F.col("_next.to_value")).otherwise(F.col("_value")).alias("_value_n"),
        F.when(moved, F.col("_next.seq")).otherwise(F.col("_last")).alias("_last_n"),
        F.when(moved, F.col("_hops") + 1).otherwise(F.col("_hops")).alias("_hops_n"),
        F.when(moved, F.concat(F.col("_fired"), F.array(F.col("_next.seq")))).otherwise(F.col("_fired")).alias("_fired_n"),
        moved.alias("_moved"),
    ).toDF(*payload, "_value", "_last", "_hops", "_fired", "_moved")


def follow_rules(states: DataFrame, rules: DataFrame) -> DataFrame:
    """Run ordered update rules over distinct states.

    ``states`` has ``_municipio`` (bigint), ``_start`` (the name before any
    rule), ``_qcase`` (the street number when some rule of the municipality is
    qualified by it, else NULL) and any payload columns; the state columns must
    be unique.  Adds ``_value`` (final name), ``_hops`` (rules fired) and
    ``_fired`` (their ``seq`` values in firing order).

    Steps run in chunks of :data:`_STEPS_PER_PASS` rounds; each chunk stores the
    states and tells whether any still moves.
    Chains follow strictly increasing ``seq``, so the loop ends.
    """
    lookup = _rule_lookup(rules)
    payload = list(states.columns)
    cur = (
        states.withColumn("_value", F.col("_start"))
        .withColumn("_last", F.lit(0).cast("bigint"))
        .withColumn("_hops", F.lit(0))
        .withColumn("_fired", F.array().cast(T.ArrayType(T.LongType())))
    )
    while True:
        step = cur
        for _ in range(_STEPS_PER_PASS):
            step = _advance(step.drop("_moved"), lookup, payload)
        # Stored states survive a lost executor and have a known size, by which
        # Spark decides whether to broadcast them.
        path = shared_scratch(states.sparkSession, "rule-states")
        step.write.parquet(path)
        cur = states.sparkSession.read.schema(step.schema).parquet(path)
        if cur.where("_moved").isEmpty():
            return cur.drop("_moved", "_last")


def qualifier_case(df: DataFrame, rules: DataFrame, number_col: str = "nu_endereco") -> DataFrame:
    """Add ``_qcase``: the street number when some update rule of the row's
    municipality names it as qualifier, else NULL (no qualified rule applies)."""
    quals = (
        update_rules(rules)
        .where(F.col("qualifier").isNotNull())
        .select(
            F.col("municipio_cod_correios").cast("bigint").alias("_q_mun"),
            F.col("qualifier").alias("_q_val"),
        )
        .distinct()
    )
    cond = (F.col(MUNICIPALITY) == F.col("_q_mun")) & (F.col(number_col) == F.col("_q_val"))
    return df.join(quals, cond, "left").withColumn("_qcase", F.col("_q_val")).drop("_q_mun", "_q_val")


def resolve_states(scoped: DataFrame, rules: DataFrame, name_col: str = "no_bairro") -> DataFrame:
    """Resolve the distinct states of in-scope rows that some update rule can
    fire on.  ``scoped`` carries ``_municipio`` and ``_qcase``.  Returns one row
    per state with ``_n`` (rows in that state), ``_value``, ``_hops``, ``_fired``."""
    sources = (
        update_rules(rules)
        .select(
            F.col("municipio_cod_correios").cast("bigint").alias("_s_mun"),
            F.col("from_value").alias("_s_from"),
        )
        .distinct()
    )
    states = (
        scoped.where(F.col(MUNICIPALITY).isNotNull())
        .join(
            sources,
            (F.col(MUNICIPALITY) == F.col("_s_mun")) & (F.col(name_col) == F.col("_s_from")),
            "left_semi",
        )
        .groupBy(MUNICIPALITY, F.col(name_col).alias("_start"), "_qcase")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return follow_rules(states, rules)


def apply_updates(df: DataFrame, localities: DataFrame, rules: DataFrame,
                  name_col: str = "no_bairro", number_col: str = "nu_endereco") -> DataFrame:
    """Apply the update rules of ``rules`` to the in-scope rows of ``df``.

    Returns ``df``'s columns plus ``_municipio``; every row survives, repeats
    stay repeated, and only ``name_col`` changes."""
    scoped = qualifier_case(with_municipality(df, localities), rules, number_col)
    resolved = resolve_states(scoped, rules, name_col).select(
        F.col(MUNICIPALITY).alias("_v_mun"), F.col("_start").alias("_v_start"),
        F.col("_qcase").alias("_v_qcase"), F.col("_value").alias("_v_value"),
    )
    cond = (
        (F.col(MUNICIPALITY) == F.col("_v_mun"))
        & (F.col(name_col) == F.col("_v_start"))
        & F.col("_qcase").eqNullSafe(F.col("_v_qcase"))
    )
    out = scoped.join(resolved, cond, "left").withColumn(
        name_col,
        F.when(F.col("_v_mun").isNotNull(), F.col("_v_value")).otherwise(F.col(name_col)),
    )
    return out.select(*df.columns, MUNICIPALITY)


def delete_listed(df: DataFrame, rules: DataFrame, name_col: str = "no_bairro") -> DataFrame:
    """Remove rows (with ``_municipio``) whose name a delete rule of their
    municipality lists.  NULL names and out-of-scope rows always stay."""
    listed = (
        delete_rules(rules)
        .select(
            F.col("municipio_cod_correios").cast("bigint").alias("_d_mun"),
            F.col("from_value").alias("_d_from"),
        )
        .distinct()
    )
    cond = (F.col(MUNICIPALITY) == F.col("_d_mun")) & (F.col(name_col) == F.col("_d_from"))
    return df.join(listed, cond, "left_anti")


def cleanse(df: DataFrame, localities: DataFrame, rules: DataFrame) -> DataFrame:
    """Updates in ``seq`` order, then deletes.  Keeps ``_municipio`` (NULL when
    out of scope) for the jobs that need the row's municipality."""
    return delete_listed(apply_updates(df, localities, rules), rules)


def rule_chains(rules: DataFrame) -> DataFrame:
    """Final outcome of every distinct (municipality, from_value, qualifier) of
    the update rules, as if a row with that name and street number ran through
    all rules of its municipality; a NULL qualifier stands for a street number
    that no rule names."""
    starts = (
        update_rules(rules)
        .select(
            F.col("municipio_cod_correios").cast("bigint").alias(MUNICIPALITY),
            F.col("from_value").alias("_start"),
            F.col("qualifier").alias("_qcase"),
        )
        .distinct()
    )
    resolved = follow_rules(starts, rules)
    listed = (
        delete_rules(rules)
        .select(
            F.col("municipio_cod_correios").cast("bigint").alias("_d_mun"),
            F.col("from_value").alias("_d_from"),
        )
        .distinct()
    )
    return (
        resolved.join(
            listed,
            (F.col(MUNICIPALITY) == F.col("_d_mun")) & (F.col("_value") == F.col("_d_from")),
            "left",
        )
        .select(
            F.col(MUNICIPALITY).alias("municipio_cod_correios"),
            F.col("_start").alias("from_value"),
            F.col("_qcase").alias("qualifier"),
            F.col("_value").alias("final_value"),
            F.col("_hops").cast("int").alias("hops"),
            F.col("_d_mun").isNotNull().alias("deleted"),
        )
    )


def rule_hits(df: DataFrame, localities: DataFrame, rules: DataFrame,
              name_col: str = "no_bairro", number_col: str = "nu_endereco") -> DataFrame:
    """Rows each rule changed on ``df``: updates count the rows they fired on,
    deletes the rows they removed (the lowest ``seq`` of a repeated delete
    wins, since it removes them first).  One row per rule, zeros included."""
    scoped = qualifier_case(with_municipality(df, localities), rules, number_col)
    resolved = resolve_states(scoped, rules, name_col)
    update_hits = (
        resolved.select(F.explode("_fired").alias("seq"), "_n")
        .groupBy("seq")
        .agg(F.sum("_n").alias("_hits"))
    )
    first_delete = (
        delete_rules(rules)
        .groupBy(F.col("municipio_cod_correios").cast("bigint").alias("_d_mun"), F.col("from_value").alias("_d_from"))
        .agg(F.min("seq").alias("_d_seq"))
    )
    updated = apply_updates(df, localities, rules, name_col, number_col)
    named = (
        updated.where(F.col(MUNICIPALITY).isNotNull() & F.col(name_col).isNotNull())
        .groupBy(MUNICIPALITY, name_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    delete_hits = (
        named.join(first_delete, (F.col(MUNICIPALITY) == F.col("_d_mun")) & (F.col(name_col) == F.col("_d_from")))
        .groupBy(F.col("_d_seq").alias("seq"))
        .agg(F.sum("_n").alias("_hits"))
    )
    hits = update_hits.unionByName(delete_hits)
    known = (
        localities.select(
            F.col("municipio_cod_correios").cast("bigint").alias("_k_mun"),
            F.col("bairro_nome").alias("_k_name"),
        ).distinct()
    )
    return (
        rules.join(hits, "seq", "left")
        .join(
            known,
            (F.col("municipio_cod_correios") == F.col("_k_mun")) & (F.col("to_value") == F.col("_k_name")),
            "left",
        )
        .select(
            F.col("seq").cast("bigint"),
            F.col("municipio_cod_correios").cast("bigint"),
            "acao",
            F.coalesce(F.col("_hits"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.when(F.col("acao") == UPDATE, F.col("_k_mun").isNotNull()).alias("writes_known"),
        )
    )
