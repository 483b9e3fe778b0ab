"""Format validation of the raw tables, with a quarantine table.

Every rule is a boolean column; a row's reasons are the array of rules it
breaks.  Rows with reasons go to the quarantine table together with them,
the rest pass on unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.functions.text import valid_period
from sanitas.sources.store import write_table

UNIT_CODE_PATTERN = r"^[0-9]{13}\z"


def _bad_unit() -> Column:
    return F.col("co_unidade").isNull() | ~F.col("co_unidade").rlike(UNIT_CODE_PATTERN)


def rules_for(table: str) -> list[tuple[str, Column]]:
    """Named format rules of a raw table; each is true when a row breaks it."""
    return {
    "estabelecimentos": [("unit_code", _bad_unit())],
    "rl_estab_complementar": [
        ("unit_code", _bad_unit()),
        ("period", ~valid_period("competencia")),
        ("negative", F.coalesce((F.col("qt_exist") < 0) | (F.col("qt_sus") < 0), F.lit(False))),
        ("public_over_total", F.coalesce(F.col("qt_sus") > F.col("qt_exist"), F.lit(False))),
    ],
    "estabelecimentos_servicos": [
        ("unit_code", _bad_unit()),
        ("missing_code", F.col("co_servico").isNull()),
        ("missing_description", F.col("ds_servico_especializado").isNull()),
    ],
    "estabelecimentos_habilitacoes": [
        ("unit_code", _bad_unit()),
        ("missing_name", F.col("no_habilitacao").isNull()),
    ],
    }[table]


def with_reasons(df: DataFrame, table: str) -> DataFrame:
    """Add ``reasons``: the names of the rules the row breaks."""
    checks = [F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules_for(table)]
    return df.withColumn("reasons", F.filter(F.array(*checks), lambda r: r.isNotNull()))


def split(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(rows breaking no rule, unchanged; rows breaking some, with reasons)."""
    tagged = with_reasons(df, table)
    good = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0)
    return good, bad


def reason_counts(quarantined: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and reason among the rows that :func:`split` set apart."""
    parts = [
        df.select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "reason", "n_rows")
        for name, df in quarantined.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_ingest_validation(tables: dict[str, DataFrame], quarantine_root: str, accepted_root: str) -> DataFrame:
    """Write each table's breaking rows with their reasons under
    ``quarantine_root``, its other rows unchanged under ``accepted_root``, and return the count of rows per table and reason."""
    quarantined = {}
    for name, df in tables.items():
        good, bad = split(df, name)
        write_table(good, f"{accepted_root}/{name}")
        write_table(bad, f"{quarantine_root}/{name}")
        quarantined[name] = df.sparkSession.read.schema(bad.schema).parquet(f"{quarantine_root}/{name}")
    return reason_counts(quarantined)
