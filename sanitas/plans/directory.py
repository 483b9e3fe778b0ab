"""The public directory: one entry per facility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.text import NOT_FOUND, UNKNOWN_LABEL, flag_true
from sanitas.operators.rules import cleanse
from sanitas.operators.scope import MUNICIPALITY
from sanitas.plans.beds import latest_bed_counts
from sanitas.plans.history import newest_rows

RECORD = ["no_fantasia", "no_bairro", "tipo_estabelecimento", "tipo_prestador"]


def _listed(values: DataFrame, **lists) -> DataFrame:
    """Sorted lists per unit of distinct values, which are few for any unit."""
    return values.groupBy("co_unidade").agg(
        *[F.sort_array(F.collect_list(value)).alias(name) for name, value in lists.items()]
    )


def facility_directory(raw, period: str) -> DataFrame:
    """Per unit in scope whose current registry rows survive cleansing: its
    record, the beds of ``period``, and its services and accreditations, each
    listed once.  If a unit's current rows differ, one of them is shown whole."""
    current = cleanse(newest_rows(raw.facilities), raw.localities, raw.rules).where(F.col(MUNICIPALITY).isNotNull())
    units = current.groupBy("co_unidade").agg(F.max(F.struct(*RECORD)).alias("_r"))
    beds = latest_bed_counts(raw.beds.where(F.col("competencia") == period)).groupBy("co_unidade").agg(
        F.sum("qt_exist").cast("bigint").alias("leitos"), F.sum("qt_sus").cast("bigint").alias("leitos_sus")
    )
    public = flag_true("ambulatorial_sus") | flag_true("hospitalar_sus")
    offered = raw.services.where(F.col("co_servico").isNotNull()).groupBy("co_unidade", "co_servico").agg(
        F.max(public).alias("_public")
    )
    services = _listed(offered, servicos=F.col("co_servico"), servicos_sus=F.when(F.col("_public"), F.col("co_servico")))
    name = F.upper("no_habilitacao")
    held = raw.accreditations.where(F.col("no_habilitacao").isNotNull()).select(
        "co_unidade", F.when(name == NOT_FOUND, UNKNOWN_LABEL).otherwise(name).alias("_name")
    ).distinct()
    accreditations = _listed(held, habilitacoes=F.col("_name"))
    none = F.array().cast("array<string>")
    return (
        units.join(beds, "co_unidade", "left")
        .join(services, "co_unidade", "left")
        .join(accreditations, "co_unidade", "left")
        .select(
            "co_unidade", *[F.col(f"_r.{c}").alias(c) for c in RECORD], "leitos", "leitos_sus",
            *[F.coalesce(c, none).alias(c) for c in ("servicos", "servicos_sus", "habilitacoes")],
        )
    )
