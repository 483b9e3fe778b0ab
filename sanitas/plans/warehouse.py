"""Warehouse-level jobs: load previews and coverage of a month's load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.keys import stable_key
from sanitas.operators.scope import MUNICIPALITY, municipality_codes
from sanitas.operators import rules as R
from sanitas.plans import dimensions as D


def facility_preview(cleaned: DataFrame) -> DataFrame:
    """Distinct in-scope registry records paired with every facility-dimension
    row of the same unit code, each pair with its own key; nothing is written."""
    records = cleaned.where(F.col(MUNICIPALITY).isNotNull()).select(*D.RAW_FACILITY_COLUMNS).distinct()
    dim = D.dim_facility(cleaned).select(F.col("id").alias("_d_id"), F.col("codigo_unidade").alias("_d_unit"))
    pairs = records.join(dim, F.col("co_unidade") == F.col("_d_unit"))
    return pairs.select(
        stable_key("facility_preview", D.facility_record_key(), "_d_id").alias("id"),
        *[F.col(src).alias(dst) for src, dst in D.FACILITY_COLUMNS.items()],
    )


def municipality_coverage_summary(month, raw) -> DataFrame:
    """Per municipality of the locality list: in-scope units, rows removed by
    delete rules, units that reached the capacity fact and units lost."""
    updated = R.apply_updates(raw.facilities, raw.localities, raw.rules)
    scoped = updated.where(F.col(MUNICIPALITY).isNotNull())
    kept = R.delete_listed(scoped, raw.rules)
    scope_units = scoped.groupBy(MUNICIPALITY).agg(
        F.count_distinct("co_unidade").alias("n_scope_units"), F.count(F.lit(1)).alias("_all")
    )
    kept_rows = kept.groupBy(MUNICIPALITY).agg(F.count(F.lit(1)).alias("_kept"))
    cap = month["fact_estabelecimentos_capacidades"].select("id_localidade", "id_estabelecimento")
    loc = month["dim_localidades"].select(F.col("id").alias("id_localidade"),
                                         F.col("municipio_cod_correios").cast("bigint").alias(MUNICIPALITY))
    fac = month["dim_estabelecimentos"].select(F.col("id").alias("id_estabelecimento"), "codigo_unidade")
    fact_units = (
        cap.join(loc, "id_localidade").join(fac, "id_estabelecimento")
        .groupBy(MUNICIPALITY).agg(F.count_distinct("codigo_unidade").alias("n_fact_units"))
    )
    muns = municipality_codes(raw.localities).select(MUNICIPALITY)
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return (
        muns.join(scope_units, MUNICIPALITY, "left")
        .join(kept_rows, MUNICIPALITY, "left")
        .join(fact_units, MUNICIPALITY, "left")
        .select(
            F.col(MUNICIPALITY).cast("int").alias("municipio_cod_correios"),
            z("n_scope_units").alias("n_scope_units"),
            (z("_all") - z("_kept")).alias("n_deleted_rows"),
            z("n_fact_units").alias("n_fact_units"),
            (z("n_scope_units") - z("n_fact_units")).alias("n_lost_units"),
        )
    )
