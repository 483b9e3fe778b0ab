"""Keeping loaded months of the capacity fact true when bed lines arrive late.

The fact is stored in versions: a refresh writes the months it touches into a
new folder and then logs them in one step, so a reader, or a run that follows a
stop, finds every month either wholly old or wholly new.  Months that no late
line touches are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sanitas.functions.text import valid_period
from sanitas.plans.facts import FACT_TABLES, fact_capacity_of_months
from sanitas.plans.load import PERIOD_COLUMN, WAREHOUSE_SCHEMAS
from sanitas.sources.store import PartitionedVersions

def monthly_capacity(spark: SparkSession, path: str) -> PartitionedVersions:
    """The stored capacity fact, one part per month."""
    schema = StructType([*(f for f in WAREHOUSE_SCHEMAS[FACT_TABLES[0]] if f.name != PERIOD_COLUMN),
                         StructField("competencia", StringType())])
    return PartitionedVersions(spark, path, "competencia", schema)


def reported_months(beds: DataFrame) -> list[str]:
    """The well-formed months of ``beds``, at most one per calendar month."""
    rows = beds.where(valid_period("competencia")).select("competencia").distinct()
    return sorted(row["competencia"] for row in rows.toLocalIterator())


def refresh_capacity(store: PartitionedVersions, members: DataFrame, beds: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Recompute the months that ``arrivals`` touch from all of ``beds``, which
    include the arrivals, and report each month's beds before and after.

    Ids depend on the registry only, so bridge rows still find their capacity
    row, and applying the same arrivals again stores the same rows."""
    touched = reported_months(arrivals)
    before = store.parts()
    if touched:
        store.replace(fact_capacity_of_months(members, beds, touched), touched)
    after = store.parts()

    def totals(held: dict[str, int], name: str) -> DataFrame:
        rows = store.read({m: v for m, v in held.items() if m in touched})
        return rows.groupBy("competencia").agg(F.sum("leitos").cast("bigint").alias(name))

    lines = arrivals.where(valid_period("competencia")).groupBy("competencia").agg(F.count(F.lit(1)).alias("n_lines"))
    return (
        lines.join(totals(before, "leitos_before"), "competencia", "left")
        .join(totals(after, "leitos_after"), "competencia", "left")
        .select("competencia", "n_lines", "leitos_before", "leitos_after")
    )
