"""Dimension loads.

Every dimension gets a stable key from its natural key (see
:mod:`sanitas.functions.keys`), so a rebuilt plan, a rerun or a second month
keeps the ids that facts already point at.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.functions.keys import stable_key
from sanitas.functions.text import (
    NOT_FOUND, UNKNOWN_LABEL,
    non_blank,
    period_month,
    period_year,
    sorts_before_sentinel,
    valid_period,
)
from sanitas.operators.relational import distinct_ignoring_case
from sanitas.operators.scope import MUNICIPALITY

FACILITY_COLUMNS = {
    "co_unidade": "codigo_unidade",
    "co_cnes": "cnes",
    "no_razao_social": "razao_social",
    "no_fantasia": "nome_fantasia",
    "no_logradouro": "logradouro",
    "nu_endereco": "endereco",
    "no_complemento": "complemento",
    "co_cep": "cep",
    "nu_latitude": "latitude",
    "nu_longitude": "longitude",
}

RAW_FACILITY_COLUMNS = [
    "co_unidade", "co_cnes", "no_razao_social", "no_fantasia", "no_logradouro", "nu_endereco",
    "no_complemento", "co_cep", "nu_latitude", "nu_longitude", "no_bairro", "tipo_estabelecimento",
    "tipo_prestador", "atende_sus", "dt_atualizacao",
]


def accreditation_name(op: str = "<"):
    """The accreditation name as the dimension stores it: names sorting before
    the not-found placeholder become the unknown label.  With ``op`` '=' only
    the placeholder itself does."""
    if op not in ("<", "="):
        raise ValueError(f"op must be '<' or '=', not {op!r}")
    unknown = sorts_before_sentinel("no_habilitacao") if op == "<" else F.col("no_habilitacao") == NOT_FOUND
    return F.when(unknown, F.lit(UNKNOWN_LABEL)).otherwise(F.col("no_habilitacao"))


def dim_accreditation(accreditations: DataFrame, op: str = "<") -> DataFrame:
    rows = accreditations.where(F.col("no_habilitacao").isNotNull()).select(
        F.col("co_habilitacao").alias("codigo"), accreditation_name(op).alias("descricao")
    )
    grouped = distinct_ignoring_case(rows, ["codigo", "descricao"])
    return grouped.select(
        stable_key("dim_habilitacoes", "_lc_codigo", "_lc_descricao").alias("id"),
        "codigo",
        "descricao",
        F.lit(None).cast("string").alias("apelido"),
        F.lit(True).alias("ativo"),
    )


def dim_service(services: DataFrame) -> DataFrame:
    rows = services.where(
        F.col("co_servico").isNotNull() & F.col("ds_servico_especializado").isNotNull()
    ).select(F.col("co_servico").alias("codigo"), F.col("ds_servico_especializado").alias("descricao"))
    grouped = distinct_ignoring_case(rows, ["codigo", "descricao"])
    return grouped.select(
        stable_key("dim_servicos", "_lc_codigo", "_lc_descricao").alias("id"),
        "codigo",
        "descricao",
        F.lit(True).alias("ativo"),
    )


def facility_type_key(name: str) -> F.Column:
    """Id of the facility type in column ``name``, whatever its case."""
    return stable_key("dim_tipos_estabelecimentos", F.lower(name))


def provider_type_key(name: str) -> F.Column:
    """Id of the provider type in column ``name``, whatever its case."""
    return stable_key("dim_tipos_prestadores", F.lower(name))


def _dim_type(cleaned: DataFrame, col: str, key) -> DataFrame:
    rows = cleaned.where(non_blank(col)).select(F.col(col).alias("nome"))
    return distinct_ignoring_case(rows, ["nome"]).select(key("nome").alias("id"), "nome")


def dim_facility_type(cleaned: DataFrame) -> DataFrame:
    """Distinct non-blank facility types of the whole cleaned registry."""
    return _dim_type(cleaned, "tipo_estabelecimento", facility_type_key)


def dim_provider_type(cleaned: DataFrame) -> DataFrame:
    """Distinct non-blank provider types of the whole cleaned registry."""
    return _dim_type(cleaned, "tipo_prestador", provider_type_key)


def facility_record_key() -> F.Column:
    """Key of a distinct registry record: all stored columns.  The update time
    counts in microseconds since the epoch, whatever the session's time zone."""
    parts = [F.unix_micros(c) if c == "dt_atualizacao" else F.col(c) for c in RAW_FACILITY_COLUMNS]
    return stable_key("dim_estabelecimentos", *parts)


def dim_facility(cleaned: DataFrame) -> DataFrame:
    """One row per distinct in-scope cleaned registry record (all stored columns
    compared), projected to its ten attributes."""
    rows = cleaned.where(F.col(MUNICIPALITY).isNotNull()).select(*RAW_FACILITY_COLUMNS).distinct()
    return rows.select(
        facility_record_key().alias("id"),
        *[F.col(src).alias(dst) for src, dst in FACILITY_COLUMNS.items()],
    )


def dim_locality(localities: DataFrame) -> DataFrame:
    """One row per neighbourhood.  All attributes are part of the key, so a
    neighbourhood whose figures change gets a new row beside the old one."""
    return localities.select(
        stable_key(
            "dim_localidades", "municipio_cod_correios", "municipio_nome", "regiao_nome", "regiao_descricao",
            "bairro_cod_correios", "bairro_nome", F.col("bairro_area_ha").cast("decimal(12,2)"), "bairro_popalacao",
            F.col("bairro_renda_media").cast("decimal(12,2)"),
        ).alias("id"),
        F.col("municipio_cod_correios").cast("int").alias("municipio_cod_correios"),
        "municipio_nome",
        "regiao_nome",
        "regiao_descricao",
        F.col("bairro_cod_correios").cast("int").alias("bairro_cod_correios"),
        "bairro_nome",
        F.col("bairro_area_ha").cast("decimal(12,2)").alias("bairro_area_ha"),
        F.col("bairro_popalacao").cast("int").alias("bairro_popalacao"),
        F.col("bairro_renda_media").cast("decimal(12,2)").alias("bairro_renda_media"),
    )


def period_key(period_col) -> F.Column:
    """Stable id of a month; the same for every run."""
    return stable_key("dim_tempos", period_year(period_col), period_month(period_col))


def dim_period_from(periods: DataFrame, col: str = "competencia") -> DataFrame:
    """One row per distinct well-formed month of ``periods[col]``."""
    months = periods.select(F.col(col).alias("_p")).where(valid_period("_p")).distinct()
    return months.select(
        period_key(F.col("_p")).alias("id"),
        period_year("_p").alias("ano"),
        period_month("_p").alias("mes"),
    )


def dim_period(spark: SparkSession, beds: DataFrame | None = None, periods: Iterable[str] | None = None) -> DataFrame:
    """The period dimension for explicit ``periods``, or else for every
    well-formed month the bed table reports."""
    if periods is not None:
        listed = spark.createDataFrame([(p,) for p in periods], "competencia string")
        return dim_period_from(listed)
    return dim_period_from(beds)
