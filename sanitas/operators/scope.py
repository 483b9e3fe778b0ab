"""Municipality scope of registry rows.

A unit code is the 6-digit municipality code followed by the 7-digit registry
number, so a row belongs to a municipality of the locality list when its code
starts with that municipality's code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MUNICIPALITY = "_municipio"
CODE_LENGTH = 6


def municipality_codes(localities: DataFrame) -> DataFrame:
    """Distinct municipality codes of a locality list, with their text form."""
    return (
        localities.select(F.col("municipio_cod_correios").cast("bigint").alias(MUNICIPALITY))
        .where(F.col(MUNICIPALITY).isNotNull())
        .distinct()
        .withColumn("_code_text", F.col(MUNICIPALITY).cast("string"))
    )


def unit_prefix(unit_col: str = "co_unidade"):
    return F.substring(F.col(unit_col), 1, CODE_LENGTH)


def with_municipality(df: DataFrame, localities: DataFrame, unit_col: str = "co_unidade") -> DataFrame:
    """Add ``_municipio``: the municipality whose code prefixes ``unit_col``,
    NULL for out-of-scope rows (NULL codes included).  Rows are never dropped
    or multiplied."""
    codes = municipality_codes(localities)
    return df.join(codes, unit_prefix(unit_col) == codes["_code_text"], "left").drop("_code_text")


def in_scope(df: DataFrame, localities: DataFrame, unit_col: str = "co_unidade") -> DataFrame:
    """Only the rows whose unit code starts with a listed municipality code."""
    codes = municipality_codes(localities)
    return df.join(codes, unit_prefix(unit_col) == codes["_code_text"], "inner").drop("_code_text")
