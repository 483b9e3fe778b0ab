"""Units and beds of every region over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sanitas.functions.text import period_month, period_year, previous_period
from sanitas.operators.rules import cleanse
from sanitas.operators.scope import MUNICIPALITY
from sanitas.plans.beds import latest_bed_counts, well_formed

REGION = ["municipio_cod_correios", "regiao_nome", "regiao_descricao"]
MICROS_PER_DAY = 86_400_000_000


def _month_number(written: Column) -> Column:
    """Months since year 0 of a timestamp's UTC month, in any session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(written) / MICROS_PER_DAY).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def region_capacity_history(raw) -> DataFrame:
    """Per reported month and region: units, beds and the change in beds since
    the month before.

    A unit counts where its registry rows valid at the end of the month place
    it: the newest ones written before the next month began.  Those rows are
    cleansed; if the rules delete them, older rows do not take their place."""
    months = well_formed(raw.beds).select("competencia").distinct().select(
        "competencia", (period_year("competencia") * 12 + period_month("competencia") - 1).alias("_month")
    )
    span = months.agg(F.min("_month").alias("_first"), F.max("_month").alias("_last"))
    unit = Window.partitionBy("co_unidade").orderBy("_from")
    # Of several updates within one month only the last is ever valid at its end.
    valid = (
        raw.facilities.where(F.col("co_unidade").isNotNull())
        .groupBy("co_unidade", _month_number(F.col("dt_atualizacao")).alias("_from"))
        .agg(F.max("dt_atualizacao").alias("dt_atualizacao"))
        .withColumn("_until", F.lead("_from").over(unit))
    )
    names = raw.localities.select(
        F.col("municipio_cod_correios").cast("bigint").alias(MUNICIPALITY), F.col("bairro_nome").alias("no_bairro"), *REGION
    )
    placed = (
        cleanse(raw.facilities, raw.localities, raw.rules)
        .join(names, [MUNICIPALITY, "no_bairro"])
        .select("co_unidade", "dt_atualizacao", *REGION)
        .distinct()
    )
    first = F.greatest("_from", "_first")
    last = F.least(F.coalesce(F.col("_until") - 1, F.col("_last")), F.col("_last"))
    members = (
        placed.join(valid, ["co_unidade", "dt_atualizacao"])
        .crossJoin(span)
        .where(first <= last)
        .select("co_unidade", *REGION, F.explode(F.sequence(first, last)).alias("_month"))
        .join(months, "_month")
    )
    beds = latest_bed_counts(raw.beds).groupBy("co_unidade", "competencia").agg(
        F.sum("qt_exist").alias("_beds"), F.sum("qt_sus").alias("_public")
    )
    history = members.join(beds, ["co_unidade", "competencia"], "left").groupBy("competencia", *REGION).agg(
        F.count(F.lit(1)).alias("n_units"),
        F.sum("_beds").cast("bigint").alias("leitos"),
        F.sum("_public").cast("bigint").alias("leitos_sus"),
    )
    region = Window.partitionBy(*REGION).orderBy("competencia")
    before = F.when(F.lag("competencia").over(region) == previous_period("competencia"), F.lag("leitos").over(region))
    return history.select(
        "competencia", F.col("municipio_cod_correios").cast("int"), "regiao_nome", "regiao_descricao",
        "n_units", "leitos", "leitos_sus", (F.col("leitos") - before).alias("change"),
    )
