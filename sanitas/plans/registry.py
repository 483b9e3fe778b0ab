"""Cleansing and inspection of the facility registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.text import folded, non_blank
from sanitas.operators import rules as R
from sanitas.operators.scope import MUNICIPALITY, with_municipality


def registry_cleanse(facilities: DataFrame, localities: DataFrame, rules: DataFrame) -> DataFrame:
    """The registry after the ordered update rules and the delete rules of each
    row's municipality; columns as stored."""
    return R.cleanse(facilities, localities, rules).drop(MUNICIPALITY)


def apply_aliases(facilities: DataFrame, localities: DataFrame, rules: DataFrame) -> DataFrame:
    """Only the unqualified update rules, in order."""
    chosen = R.update_rules(rules).where(F.col("qualifier").isNull())
    return R.apply_updates(facilities, localities, chosen).drop(MUNICIPALITY)


def apply_qualified_aliases(facilities: DataFrame, localities: DataFrame, rules: DataFrame) -> DataFrame:
    """Only the update rules that also need the street number, in order."""
    chosen = R.update_rules(rules).where(F.col("qualifier").isNotNull())
    return R.apply_updates(facilities, localities, chosen).drop(MUNICIPALITY)


def delete_rows(facilities: DataFrame, localities: DataFrame, rules: DataFrame) -> DataFrame:
    """The raw registry without in-scope rows whose name a delete rule lists."""
    return R.delete_listed(with_municipality(facilities, localities), rules).drop(MUNICIPALITY)


def neighbourhood_names(facilities: DataFrame, localities: DataFrame) -> DataFrame:
    """Distinct raw spellings per municipality, to write rules from."""
    scoped = with_municipality(facilities, localities).where(F.col(MUNICIPALITY).isNotNull())
    return (
        scoped.select(F.col(MUNICIPALITY).cast("int").alias("municipio_cod_correios"), "no_bairro")
        .distinct()
        .orderBy("municipio_cod_correios", F.col("no_bairro").asc_nulls_last())
    )


def locality_names(localities: DataFrame) -> DataFrame:
    """(municipality, name, code) of every locality, for exact name matching."""
    return localities.select(
        F.col("municipio_cod_correios").cast("bigint").alias("_l_mun"),
        F.col("bairro_nome").alias("_l_name"),
        F.col("bairro_cod_correios").alias("_l_code"),
    )


def with_match(cleaned: DataFrame, localities: DataFrame) -> DataFrame:
    """Add ``_matched``: the row's name equals a locality name of its
    municipality exactly.  Expects ``_municipio``; no rows are multiplied."""
    names = locality_names(localities).select("_l_mun", "_l_name").distinct()
    cond = (F.col(MUNICIPALITY) == F.col("_l_mun")) & (F.col("no_bairro") == F.col("_l_name"))
    return cleaned.join(names, cond, "left").withColumn("_matched", F.col("_l_mun").isNotNull()).drop("_l_mun", "_l_name")


def unmatched_neighbourhoods(cleaned: DataFrame, localities: DataFrame) -> DataFrame:
    """Cleaned in-scope names that no locality of the municipality carries."""
    rows = with_match(cleaned.where(F.col(MUNICIPALITY).isNotNull()), localities)
    return (
        rows.where(~F.col("_matched"))
        .groupBy(F.col(MUNICIPALITY).cast("int").alias("municipio_cod_correios"), "no_bairro")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("co_unidade").alias("n_units"))
    )


def facility_rejects(cleaned: DataFrame, localities: DataFrame) -> DataFrame:
    """In-scope cleaned rows that cannot reach the capacity fact, with the
    first reason: no locality, then no facility type, then no provider type."""
    rows = with_match(cleaned.where(F.col(MUNICIPALITY).isNotNull()), localities)
    reason = (
        F.when(~F.col("_matched"), F.lit("locality"))
        .when(~non_blank("tipo_estabelecimento"), F.lit("facility_type"))
        .when(~non_blank("tipo_prestador"), F.lit("provider_type"))
    )
    return (
        rows.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("co_unidade", "no_bairro", "tipo_estabelecimento", "tipo_prestador", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def suggest_alias_rules(cleaned: DataFrame, localities: DataFrame) -> DataFrame:
    """Candidate rules: unmatched spellings whose folded form (accents and case
    removed, blanks collapsed) equals that of a locality of the municipality."""
    spellings = (
        unmatched_neighbourhoods(cleaned, localities)
        .where(F.col("no_bairro").isNotNull())
        .select("municipio_cod_correios", F.col("no_bairro").alias("from_value"), "n_rows")
        .withColumn("_fold", folded(F.col("from_value")))
        .where(F.col("_fold") != "")
    )
    targets = (
        localities.select(
            F.col("municipio_cod_correios").cast("int").alias("_t_mun"),
            F.col("bairro_nome").alias("to_value"),
        )
        .distinct()
        .withColumn("_t_fold", folded(F.col("to_value")))
        .where(F.col("_t_fold") != "")
    )
    cond = (F.col("municipio_cod_correios") == F.col("_t_mun")) & (F.col("_fold") == F.col("_t_fold"))
    return spellings.join(targets, cond).select(
        "municipio_cod_correios", "from_value", "to_value", F.col("n_rows").cast("bigint")
    )


def impute_neighbourhood_from_postcode(cleaned: DataFrame, localities: DataFrame) -> DataFrame:
    """For each municipality and 5-digit postcode prefix with unmatched rows,
    the locality most matched rows of that prefix point at (ties: lowest
    neighbourhood code)."""
    cep = F.regexp_replace(F.col("co_cep"), "^([^-]*)-", "$1")
    rows = (
        cleaned.where(F.col(MUNICIPALITY).isNotNull())
        .withColumn("_cep", cep)
        .where(F.col("_cep").rlike(r"^[0-9]{8}\z"))
        .withColumn("cep_prefixo", F.substring("_cep", 1, 5))
    )
    locs = locality_names(localities)
    cond = (F.col(MUNICIPALITY) == F.col("_l_mun")) & (F.col("no_bairro") == F.col("_l_name"))
    support = (
        rows.join(locs, cond, "inner")
        .groupBy(MUNICIPALITY, "cep_prefixo", "_l_code", "_l_name")
        .agg(F.count(F.lit(1)).alias("n_support"))
        .groupBy(MUNICIPALITY, "cep_prefixo")
        .agg(F.max(F.struct(F.col("n_support"), (-F.col("_l_code")).alias("_neg"), F.col("_l_code"), F.col("_l_name"))).alias("_pick"))
    )
    unmatched = (
        with_match(rows, localities)
        .where(~F.col("_matched"))
        .groupBy(MUNICIPALITY, "cep_prefixo")
        .agg(F.count(F.lit(1)).alias("n_unmatched"))
    )
    return unmatched.join(support, [MUNICIPALITY, "cep_prefixo"], "inner").select(
        F.col(MUNICIPALITY).cast("int").alias("municipio_cod_correios"),
        "cep_prefixo",
        F.col("_pick._l_code").cast("bigint").alias("bairro_cod_correios"),
        F.col("_pick._l_name").alias("bairro_nome"),
        F.col("_pick.n_support").cast("bigint").alias("n_support"),
        F.col("n_unmatched").cast("bigint"),
    )


def duplicate_facility_records(facilities: DataFrame) -> DataFrame:
    """Unit codes held by several raw rows: all rows, distinct rows, distinct
    update times.  Distinct rows are counted after a first aggregation over
    all columns, so NULL columns count like any value."""
    per_row = facilities.where(F.col("co_unidade").isNotNull()).groupBy(*facilities.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("co_unidade")
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.count_distinct("dt_atualizacao").alias("n_times"),
        )
        .where(F.col("n_rows") > 1)
        .select("co_unidade", F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"), F.col("n_times").cast("bigint"))
    )


def orphan_detail_rows(facilities: DataFrame, details: dict[str, DataFrame]) -> DataFrame:
    """Detail rows whose unit code the registry never holds.  All tables are counted
    per unit code in one aggregation with map-side partial counts, so a unit with a
    huge share of rows costs one row per task before the shuffle, and no task holds a
    list of the registered units."""
    units = facilities.select("co_unidade", F.lit(None).cast("string").alias("table_name")).where(F.col("co_unidade").isNotNull())
    for name, df in details.items():
        units = units.unionAll(df.select("co_unidade", F.lit(name)))
    counts = [F.count_if(F.col("table_name") == name).alias(f"_n{i}") for i, name in enumerate(details)]
    per_unit = units.groupBy("co_unidade").agg(F.count_if(F.col("table_name").isNull()).alias("_registered"), *counts)
    per_table = F.array(*[F.struct(F.lit(name).alias("table_name"), F.col(f"_n{i}").alias("n_rows")) for i, name in enumerate(details)])
    return (
        per_unit.where(F.col("_registered") == 0)
        .select("co_unidade", F.explode(per_table).alias("_t"))
        .where(F.col("_t.n_rows") > 0)
        .select("_t.table_name", "co_unidade", "_t.n_rows")
    )
