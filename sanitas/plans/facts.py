"""Fact loads for one reporting month.

The capacity fact pairs every in-scope cleaned registry record with its
locality, every facility-dimension row of its unit code, its two type rows and
the unit's bed lines of the month, then sums beds per (locality, facility row,
types, raw public-service flag).  Rather than joining bed lines row by row,
beds are summed per unit first (map-side partial aggregation keeps a unit with
a huge share of bed lines cheap) and registry rows are counted per distinct
content; a group's total is then the sum of ``rows x unit total`` -- the same
number the row-level join gives, NULL when every bed value is NULL.

The bridge facts keep one row per combination, duplicates included.  They are
built from counted distinct combinations and expanded with ``sequence`` at the
end, which also hands every copy a stable ordinal for its key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.functions.keys import stable_key
from sanitas.functions.text import flag_true, non_blank
from sanitas.operators.scope import MUNICIPALITY
from sanitas.plans import dimensions as D
from sanitas.sources.store import stored_copy

SERVICE_FLAGS = ["ambulatorial_sus", "ambulatorial", "hospitalar_sus", "hospitalar"]


def unit_bed_totals(beds: DataFrame, period: str) -> DataFrame:
    """Per unit: sums of ``qt_exist`` and ``qt_sus`` over its lines of ``period``."""
    return (
        beds.where(F.col("competencia") == F.lit(period))
        .groupBy("co_unidade")
        .agg(F.sum("qt_exist").alias("_u_leitos"), F.sum("qt_sus").alias("_u_leitos_sus"))
    )


CAPACITY_KEYS = ["id_localidade", "id_estabelecimento", "id_tipo_estabelecimento", "id_tipo_prestador", "atende_sus"]


def capacity_members(cleaned: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The registry's side of the capacity fact, the same for every month:
    (unit, keys of a capacity row, ``_n`` registry rows behind it)."""
    typed = cleaned.where(
        F.col(MUNICIPALITY).isNotNull() & non_blank("tipo_estabelecimento") & non_blank("tipo_prestador")
    )
    # A type's id follows from its name, so hot type names are never joined on.
    rows = typed.groupBy(
        MUNICIPALITY, "co_unidade", "no_bairro",
        D.facility_type_key("tipo_estabelecimento").alias("id_tipo_estabelecimento"),
        D.provider_type_key("tipo_prestador").alias("id_tipo_prestador"), "atende_sus",
    ).agg(F.count(F.lit(1)).alias("_n"))
    loc = dims["dim_localidades"].select(
        F.col("id").alias("id_localidade"),
        F.col("municipio_cod_correios").cast("bigint").alias("_l_mun"),
        F.col("bairro_nome").alias("_l_name"),
    )
    fac = dims["dim_estabelecimentos"].select(F.col("id").alias("id_estabelecimento"), F.col("codigo_unidade").alias("_d_unit"))
    return (
        rows.join(loc, (F.col(MUNICIPALITY) == F.col("_l_mun")) & (F.col("no_bairro") == F.col("_l_name")))
        .join(fac, F.col("co_unidade") == F.col("_d_unit"))
        .select("co_unidade", *CAPACITY_KEYS, "_n")
    )


def _capacity_rows(members: DataFrame, *month: str) -> DataFrame:
    return members.groupBy(*month, *CAPACITY_KEYS).agg(
        F.sum(F.col("_n") * F.col("_u_leitos")).alias("_leitos"),
        F.sum(F.col("_n") * F.col("_u_leitos_sus")).alias("_leitos_sus"),
    )


def capacity_key(period) -> F.Column:
    """Id of the capacity row that a registry record belongs to."""
    return stable_key("fact_estabelecimentos_capacidades", period, *CAPACITY_KEYS)


def _capacity_columns(period) -> list:
    return [
        capacity_key(period).alias("id"),
        D.period_key(period).alias("id_tempo"),
        "id_localidade",
        "id_estabelecimento",
        "id_tipo_estabelecimento",
        "id_tipo_prestador",
        F.col("_leitos").cast("int").alias("leitos"),
        F.col("_leitos_sus").cast("int").alias("leitos_sus"),
        flag_true("atende_sus").alias("atende_sus"),
    ]


def fact_capacity(cleaned: DataFrame, beds: DataFrame, dims: dict[str, DataFrame], period: str) -> DataFrame:
    return capacity_of_members(capacity_members(cleaned, dims), beds, period)


def capacity_of_members(members: DataFrame, beds: DataFrame, period: str) -> DataFrame:
    """The capacity fact of ``period`` from the registry's side of it."""
    counted = members.join(unit_bed_totals(beds, period), "co_unidade", "left")
    return _capacity_rows(counted).select(*_capacity_columns(F.lit(period)))


def fact_capacity_of_months(members: DataFrame, beds: DataFrame, months: list[str]) -> DataFrame:
    """The capacity fact of several months at once, with their ``competencia``.
    Each month's rows and ids are those of :func:`fact_capacity`."""
    totals = (
        beds.where(F.col("competencia").isin(months))
        .groupBy("co_unidade", "competencia")
        .agg(F.sum("qt_exist").alias("_u_leitos"), F.sum("qt_sus").alias("_u_leitos_sus"))
    )
    every_month = members.withColumn("competencia", F.explode(F.array(*[F.lit(m) for m in months])))
    joined = every_month.join(totals, ["co_unidade", "competencia"], "left")
    return _capacity_rows(joined, "competencia").select("competencia", *_capacity_columns(F.col("competencia")))


def _capacity_per_unit(cleaned: DataFrame, capacity: DataFrame, facility_dim: DataFrame) -> DataFrame:
    """(unit, capacity id, registry rows of the unit): each capacity row of a
    facility-dimension row of the unit, once per in-scope cleaned row of it."""
    registry_rows = (
        cleaned.where(F.col(MUNICIPALITY).isNotNull())
        .groupBy("co_unidade")
        .agg(F.count(F.lit(1)).alias("_nr"))
    )
    cap = capacity.select(F.col("id").alias("id_estabelecimento_capacidade"), "id_estabelecimento")
    fac = facility_dim.select(F.col("id").alias("id_estabelecimento"), F.col("codigo_unidade").alias("co_unidade"))
    return cap.join(fac, "id_estabelecimento").join(registry_rows, "co_unidade").drop("id_estabelecimento")


def service_links(cleaned: DataFrame, services: DataFrame, capacity: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Distinct service-bridge contents with ``_copies``, their multiplicity."""
    lines = services.groupBy(
        "co_unidade",
        F.lower("co_servico").alias("_code"),
        "ds_servico_especializado",
        *[flag_true(c).alias(c) for c in SERVICE_FLAGS],
    ).agg(F.count(F.lit(1)).alias("_ns"))
    svc = dims["dim_servicos"].select(F.col("id").alias("id_servico"), F.lower("codigo").alias("_v_code"))
    units = _capacity_per_unit(cleaned, capacity, dims["dim_estabelecimentos"])
    content = ["id_estabelecimento_capacidade", "id_servico", "ds_servico_especializado", *SERVICE_FLAGS]
    return (
        units.join(lines, "co_unidade")
        .join(svc, F.col("_code") == F.col("_v_code"))
        .groupBy(*content)
        .agg(F.sum(F.col("_nr") * F.col("_ns")).alias("_copies"))
    )


def fact_services(
    cleaned: DataFrame, services: DataFrame, capacity: DataFrame, dims: dict[str, DataFrame], dedupe: bool = False
) -> DataFrame:
    """The bridge rows with their multiplicity; with ``dedupe`` each distinct row once."""
    links = service_links(cleaned, services, capacity, dims)
    if dedupe:
        links = links.withColumn("_copies", F.lit(1).cast("bigint"))
    content = ["id_estabelecimento_capacidade", "id_servico", "ds_servico_especializado", *SERVICE_FLAGS]
    copies = links.select(*content, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))).alias("_copy"))
    return copies.select(
        stable_key("fact_estabelecimentos_servicos", *content, "_copy").alias("id"), *content
    )


def accreditation_links(cleaned: DataFrame, accreditations: DataFrame, capacity: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Distinct accreditation-bridge contents with ``_copies``."""
    lines = accreditations.groupBy("co_unidade", F.lower("co_habilitacao").alias("_code")).agg(
        F.count(F.lit(1)).alias("_nh")
    )
    acc = dims["dim_habilitacoes"].select(F.col("id").alias("id_habilitacao"), F.lower("codigo").alias("_a_code"))
    units = _capacity_per_unit(cleaned, capacity, dims["dim_estabelecimentos"])
    return (
        units.join(lines, "co_unidade")
        .join(acc, F.col("_code") == F.col("_a_code"))
        .groupBy("id_estabelecimento_capacidade", "id_habilitacao")
        .agg(F.sum(F.col("_nr") * F.col("_nh")).alias("_copies"))
    )


def fact_accreditations(
    cleaned: DataFrame, accreditations: DataFrame, capacity: DataFrame, dims: dict[str, DataFrame], dedupe: bool = False
) -> DataFrame:
    """The bridge rows with their multiplicity; with ``dedupe`` each distinct row once."""
    links = accreditation_links(cleaned, accreditations, capacity, dims)
    if dedupe:
        links = links.withColumn("_copies", F.lit(1).cast("bigint"))
    content = ["id_estabelecimento_capacidade", "id_habilitacao"]
    copies = links.select(*content, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))).alias("_copy"))
    return copies.select(stable_key("fact_estabelecimentos_habilitacoes", *content, "_copy").alias("id"), *content)


DIMENSION_TABLES = [
    "dim_estabelecimentos",
    "dim_habilitacoes",
    "dim_localidades",
    "dim_servicos",
    "dim_tempos",
    "dim_tipos_estabelecimentos",
    "dim_tipos_prestadores",
]
FACT_TABLES = [
    "fact_estabelecimentos_capacidades",
    "fact_estabelecimentos_servicos",
    "fact_estabelecimentos_habilitacoes",
]
TABLES = DIMENSION_TABLES + FACT_TABLES


@dataclass
class MonthModel:
    """Lazy DataFrames of one month's warehouse, plus the cleaned registry
    (with ``_municipio``) they were built from."""

    period: str
    cleaned: DataFrame
    tables: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def month_dimensions(spark: SparkSession, raw, period: str, cleaned: DataFrame) -> dict[str, DataFrame]:
    """The seven dimensions of ``period``, as lazy DataFrames."""
    return {
        "dim_estabelecimentos": D.dim_facility(cleaned),
        "dim_habilitacoes": D.dim_accreditation(raw.accreditations),
        "dim_localidades": D.dim_locality(raw.localities),
        "dim_servicos": D.dim_service(raw.services),
        "dim_tempos": D.dim_period(spark, periods=[period]),
        "dim_tipos_estabelecimentos": D.dim_facility_type(cleaned),
        "dim_tipos_prestadores": D.dim_provider_type(cleaned),
    }


def build_month(spark: SparkSession, raw, period: str, cleaned: DataFrame | None = None) -> MonthModel:
    """All ten warehouse tables of ``period`` from the raw inputs, as lazy
    DataFrames in dependency order.  ``cleaned`` may be a registry already
    cleansed (and stored) by the caller; it must carry ``_municipio``."""
    from sanitas.operators.rules import cleanse

    if cleaned is None:
        # Four consumers read the cleaned registry; materialise it once in
        # the shared checkpoint folder instead of recomputing it per consumer.
        cleaned = cleanse(raw.facilities, raw.localities, raw.rules).checkpoint()
    dims = month_dimensions(spark, raw, period, cleaned)
    for name in ("dim_tipos_estabelecimentos", "dim_tipos_prestadores"):
        # A few rows that most of the registry refers to: stored, they are small enough to broadcast.
        dims[name] = stored_copy(dims[name], name)
    capacity = fact_capacity(cleaned, raw.beds, dims, period)
    tables = dict(dims)
    tables["fact_estabelecimentos_capacidades"] = capacity
    tables["fact_estabelecimentos_servicos"] = fact_services(cleaned, raw.services, capacity, dims)
    tables["fact_estabelecimentos_habilitacoes"] = fact_accreditations(cleaned, raw.accreditations, capacity, dims)
    return MonthModel(period, cleaned, tables)
