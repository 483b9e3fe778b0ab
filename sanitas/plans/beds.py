"""Bed-line jobs over the monthly bed table, the largest input.

Every job here aggregates with a map-side partial step before its shuffle, so
a unit that resubmits a large share of all lines costs one partial row per
task instead of one task holding all of its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sanitas.functions.text import period_end_utc, previous_period, valid_period
from sanitas.operators.scope import in_scope

LINE_KEY = ["co_unidade", "competencia", "co_leito"]
BED_COLUMNS = ["co_unidade", "competencia", "co_leito", "co_tipo_leito", "qt_exist", "qt_sus", "dt_atualizacao"]


def well_formed(beds: DataFrame) -> DataFrame:
    return beds.where(valid_period("competencia"))


def latest_bed_counts(beds: DataFrame) -> DataFrame:
    """The latest line per (unit, month, bed code): greatest update time, then
    greatest ``qt_exist``, then ``qt_sus`` (NULLs lowest).  A ``max`` over a
    struct is a plain hash aggregate with partial aggregation -- no sort and no
    window over a hot unit's lines."""
    best = F.max(F.struct("dt_atualizacao", "qt_exist", "qt_sus", "co_tipo_leito")).alias("_best")
    return well_formed(beds).groupBy(*LINE_KEY).agg(best).select(
        *LINE_KEY,
        F.col("_best.co_tipo_leito").alias("co_tipo_leito"),
        F.col("_best.qt_exist").alias("qt_exist"),
        F.col("_best.qt_sus").alias("qt_sus"),
        F.col("_best.dt_atualizacao").alias("dt_atualizacao"),
    ).select(*BED_COLUMNS)


def municipality_of_unit():
    return F.substring("co_unidade", 1, 6)


def bed_trend_by_month(latest: DataFrame) -> DataFrame:
    """Per municipality code and month: units, lines and bed sums."""
    return latest.groupBy(municipality_of_unit().alias("municipio"), "competencia").agg(
        F.count_distinct("co_unidade").alias("n_units"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("qt_exist").cast("bigint").alias("leitos"),
        F.sum("qt_sus").cast("bigint").alias("leitos_sus"),
    )


def bed_month_over_month_change(latest: DataFrame) -> DataFrame:
    """Each unit's month total next to the previous calendar month's.  The
    window runs over the small per-unit month totals, never over bed lines."""
    monthly = latest.groupBy("co_unidade", "competencia").agg(F.sum("qt_exist").cast("bigint").alias("leitos"))
    w = Window.partitionBy("co_unidade").orderBy("competencia")
    prev_month = F.lag("competencia").over(w)
    prev_value = F.lag("leitos").over(w)
    prev = F.when(prev_month == previous_period("competencia"), prev_value)
    return monthly.select(
        "co_unidade", "competencia", "leitos", prev.alias("prev_leitos"),
    ).withColumn("change", F.col("leitos") - F.col("prev_leitos"))


def late_bed_rows(beds: DataFrame, grace_days: int) -> DataFrame:
    """Lines arriving after the first instant (UTC) of the next month plus
    ``grace_days`` days, per well-formed month."""
    deadline = period_end_utc("competencia") + F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(grace_days))
    late = (F.col("dt_atualizacao") > deadline).cast("int")
    return (
        well_formed(beds)
        .groupBy("competencia")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(late).cast("bigint").alias("n_late"))
        .select("competencia", "n_rows", "n_late",
                (F.col("n_late").cast("double") / F.col("n_rows").cast("double")).alias("late_share"))
    )


def busiest_unit(beds: DataFrame) -> DataFrame:
    """The unit code with the most bed lines (ties: the smallest code), as a
    one-row DataFrame; a top-1 report."""
    return (
        beds.groupBy("co_unidade").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("co_unidade").asc())
        .limit(1)
        .select("co_unidade")
    )


def bed_rows(beds: DataFrame, unit: str, period: str) -> DataFrame:
    """Raw lines of one unit and month, exact matches, all lines kept."""
    return beds.where((F.col("co_unidade") == F.lit(unit)) & (F.col("competencia") == F.lit(period))).select(*BED_COLUMNS)


def bed_totals(beds: DataFrame, unit: str, period: str) -> DataFrame:
    rows = beds.where((F.col("co_unidade") == F.lit(unit)) & (F.col("competencia") == F.lit(period)))
    return rows.groupBy("co_unidade", "competencia").agg(
        F.sum("qt_exist").cast("bigint").alias("leitos"), F.sum("qt_sus").cast("bigint").alias("leitos_sus")
    ).select("co_unidade", "leitos", "leitos_sus", "competencia")


def bed_totals_by_facility(facilities: DataFrame, beds: DataFrame, localities: DataFrame, period: str) -> DataFrame:
    """Beds per in-scope registered unit: every bed line counts once per
    registry row of its unit, computed as registry rows x unit totals."""
    registry = in_scope(facilities, localities).groupBy("co_unidade").agg(F.count(F.lit(1)).alias("_nr"))
    unit_beds = (
        beds.where(F.col("competencia") == F.lit(period))
        .groupBy("co_unidade")
        .agg(F.sum("qt_exist").alias("_b"), F.sum("qt_sus").alias("_bs"))
    )
    return registry.join(unit_beds, "co_unidade").select(
        "co_unidade",
        (F.col("_nr") * F.col("_b")).cast("bigint").alias("leitos"),
        (F.col("_nr") * F.col("_bs")).cast("bigint").alias("leitos_sus"),
        F.lit(period).alias("competencia"),
    )


def store_for_lookups(beds: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """A copy of the bed lines, at a ``path`` not yet in use, that answers questions about single units fast.

    Lines are sorted by unit, and every row group has a Bloom filter of its units, so
    :func:`bed_rows` and :func:`bed_totals` skip nearly all of the table.  Month and time are part
    of the order, which spreads a unit with a large share of the lines over many files."""
    order = ["co_unidade", "competencia", "dt_atualizacao"]
    ranged = beds.repartitionByRange(files, *order) if files else beds.repartitionByRange(*order)
    ranged.sortWithinPartitions(*order).write.option("parquet.bloom.filter.enabled#co_unidade", "true").parquet(path)
    return beds.sparkSession.read.schema(beds.schema).parquet(path)


def approx_units_per_month(beds: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct units per well-formed month."""
    return well_formed(beds).groupBy("competencia").agg(
        F.approx_count_distinct("co_unidade", rsd).cast("bigint").alias("n_units")
    )


def approx_bed_quantiles(latest: DataFrame, period: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of ``qt_exist`` per bed group for one month."""
    rows = latest.where((F.col("competencia") == F.lit(period)) & F.col("qt_exist").isNotNull())
    return rows.groupBy("co_tipo_leito").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx("qt_exist", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("qt_exist", 0.9, accuracy).cast("int").alias("p90"),
    )
