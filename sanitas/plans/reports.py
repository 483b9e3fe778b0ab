"""Regional indicators for the dashboard.

Reports read the month's warehouse tables (lazy or stored).  Spark broadcasts
the dimension sides of the star joins where their size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from sanitas.operators.relational import mean_ratio

REGION = ["municipio_cod_correios", "regiao_nome", "regiao_descricao"]


def _region_measures(prefix: str = ""):
    """Area, population, mean income and purchasing power over grouped rows.
    Purchasing power multiplies the exact sums first and divides last."""
    area = F.sum("bairro_area_ha")
    pop = F.sum("bairro_popalacao")
    income_sum = F.sum("bairro_renda_media")
    income_n = F.count("bairro_renda_media")
    return [
        area.cast("decimal(22,2)").alias("area_ha"),
        pop.cast("bigint").alias("populacao"),
        mean_ratio(income_sum, income_n).alias("renda_media"),
        F.when(income_n > 0, (pop.cast("decimal(20,0)") * income_sum).cast("double") / income_n.cast("double")).alias(
            "poder_aquisitivo"
        ),
    ]


def region_profile(dim_locality: DataFrame) -> DataFrame:
    """Per region: total area, total population, unweighted mean income and
    population x mean income."""
    return (
        dim_locality.groupBy(F.col("municipio_cod_correios").cast("int").alias("municipio_cod_correios"), "regiao_nome", "regiao_descricao")
        .agg(*_region_measures())
        .orderBy(*REGION)
    )


def _capacity_star(capacity: DataFrame, dim_locality: DataFrame, dim_provider: DataFrame) -> DataFrame:
    loc = dim_locality.withColumnRenamed("id", "id_localidade")
    prov = dim_provider.select(F.col("id").alias("id_tipo_prestador"), F.col("nome").alias("tipo_prestador"))
    return capacity.join(loc, "id_localidade").join(prov, "id_tipo_prestador")


def region_provider_counts(capacity: DataFrame, dim_locality: DataFrame, dim_provider: DataFrame) -> DataFrame:
    star = _capacity_star(capacity, dim_locality, dim_provider)
    return (
        star.groupBy(*REGION, F.lower("tipo_prestador").alias("_pt"))
        .agg(F.min("tipo_prestador").alias("tipo_prestador"), F.count(F.lit(1)).alias("n_facilities"))
        .select(F.col("municipio_cod_correios").cast("int"), "regiao_nome", "regiao_descricao", "tipo_prestador",
                F.col("n_facilities").cast("bigint"))
        .orderBy(*REGION, "tipo_prestador")
    )


def region_provider_profile(capacity: DataFrame, dim_locality: DataFrame, dim_provider: DataFrame) -> DataFrame:
    """Region measures summed once per capacity row, so neighbourhoods weigh by
    how many capacity rows they hold, next to the row count."""
    star = _capacity_star(capacity, dim_locality, dim_provider)
    return (
        star.groupBy(*REGION, F.lower("tipo_prestador").alias("_pt"))
        .agg(F.min("tipo_prestador").alias("tipo_prestador"), *_region_measures(), F.count(F.lit(1)).alias("n_facilities"))
        .select(F.col("municipio_cod_correios").cast("int"), "regiao_nome", "regiao_descricao", "tipo_prestador",
                "area_ha", "populacao", "renda_media", "poder_aquisitivo", F.col("n_facilities").cast("bigint"))
        .orderBy(*REGION, "tipo_prestador")
    )


def region_profile_with_counts(capacity: DataFrame, dim_locality: DataFrame, dim_provider: DataFrame) -> DataFrame:
    """Each region's unweighted profile beside its per-provider-type counts."""
    counts = region_provider_counts(capacity, dim_locality, dim_provider)
    profile = region_profile(dim_locality)
    return counts.join(profile, REGION, "inner").select(
        *REGION, "tipo_prestador", "area_ha", "populacao", "renda_media", "poder_aquisitivo", "n_facilities"
    )


def provider_type_share_by_region(capacity: DataFrame, dim_locality: DataFrame, dim_provider: DataFrame) -> DataFrame:
    counts = region_provider_counts(capacity, dim_locality, dim_provider)
    region_total = F.sum("n_facilities").over(Window.partitionBy(*REGION))
    return counts.select(*REGION, "tipo_prestador", "n_facilities",
                         (F.col("n_facilities").cast("double") / region_total.cast("double")).alias("share"))


def region_bed_supply(capacity: DataFrame, dim_locality: DataFrame) -> DataFrame:
    """Per region of the locality list: capacity rows, beds, population and
    beds per thousand inhabitants; regions without rows show zeros."""
    loc = dim_locality.select(F.col("id").alias("id_localidade"), *REGION)
    per_region = (
        capacity.join(loc, "id_localidade")
        .groupBy(*REGION)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("leitos").alias("_b"), F.sum("leitos_sus").alias("_bs"))
    )
    profile = region_profile(dim_locality).select(*REGION, "populacao")
    leitos = F.coalesce(F.col("_b"), F.lit(0)).cast("bigint")
    return profile.join(per_region, REGION, "left").select(
        *REGION,
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_facilities"),
        leitos.alias("leitos"),
        F.coalesce(F.col("_bs"), F.lit(0)).cast("bigint").alias("leitos_sus"),
        "populacao",
        F.when(F.col("populacao") > 0, F.lit(1000.0) * leitos.cast("double") / F.col("populacao").cast("double")).alias(
            "leitos_per_1000"
        ),
    )


def neighbourhood_facility_density(capacity: DataFrame, dim_locality: DataFrame) -> DataFrame:
    per_loc = capacity.groupBy("id_localidade").agg(F.count(F.lit(1)).alias("_n"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    area = F.col("bairro_area_ha")
    pop = F.col("bairro_popalacao")
    return dim_locality.join(per_loc, dim_locality["id"] == per_loc["id_localidade"], "left").select(
        "bairro_cod_correios",
        "bairro_nome",
        n.alias("n_facilities"),
        F.when(area > 0, n.cast("double") / (area.cast("double") / F.lit(100.0))).alias("per_km2"),
        F.when(pop > 0, F.lit(10000.0) * n.cast("double") / pop.cast("double")).alias("per_10k"),
    )


def _bridge_star(links: DataFrame, capacity: DataFrame, dim_locality: DataFrame, dim_facility: DataFrame) -> DataFrame:
    loc = dim_locality.select(F.col("id").alias("id_localidade"), *REGION)
    cap = capacity.select(F.col("id").alias("id_estabelecimento_capacidade"), "id_localidade", "id_estabelecimento")
    fac = dim_facility.select(F.col("id").alias("id_estabelecimento"), "codigo_unidade")
    return links.join(cap, "id_estabelecimento_capacidade").join(loc, "id_localidade").join(fac, "id_estabelecimento")


def region_service_coverage(service_bridge: DataFrame, capacity: DataFrame, dim_locality: DataFrame,
                            dim_facility: DataFrame, dim_service: DataFrame) -> DataFrame:
    """Units offering each service per region, and those offering it to the
    public system.  Accepts the bridge fact or its distinct contents."""
    svc = dim_service.select(F.col("id").alias("id_servico"), "codigo")
    star = _bridge_star(service_bridge, capacity, dim_locality, dim_facility).join(svc, "id_servico")
    units = star.groupBy(*REGION, F.lower("codigo").alias("_code"), "codigo_unidade").agg(
        F.min("codigo").alias("codigo"),
        F.bool_or("ambulatorial_sus").alias("_ambulatorial"),
        F.bool_or("hospitalar_sus").alias("_hospitalar"),
    )
    return (
        units.where(F.col("codigo_unidade").isNotNull())
        .groupBy(*REGION, "_code")
        .agg(
            F.min("codigo").alias("codigo"),
            F.count(F.lit(1)).alias("n_units"),
            F.count_if("_ambulatorial").alias("n_ambulatorial_sus"),
            F.count_if("_hospitalar").alias("n_hospitalar_sus"),
        )
        .select(F.col("municipio_cod_correios").cast("int"), "regiao_nome", "regiao_descricao", "codigo",
                "n_units", "n_ambulatorial_sus", "n_hospitalar_sus")
    )


def region_accreditation_counts(accreditation_bridge: DataFrame, capacity: DataFrame, dim_locality: DataFrame,
                                dim_facility: DataFrame, dim_accreditation: DataFrame) -> DataFrame:
    acc = dim_accreditation.select(F.col("id").alias("id_habilitacao"), "codigo")
    star = _bridge_star(accreditation_bridge, capacity, dim_locality, dim_facility).join(acc, "id_habilitacao")
    return (
        star.groupBy(*REGION, F.lower("codigo").alias("_code"))
        .agg(F.min("codigo").alias("codigo"), F.count_distinct("codigo_unidade").alias("n_units"))
        .select(F.col("municipio_cod_correios").cast("int"), "regiao_nome", "regiao_descricao", "codigo", "n_units")
    )


def region_public_service_share(capacity: DataFrame, dim_locality: DataFrame) -> DataFrame:
    """Per region with capacity rows: how many of them serve the public
    system, their share, and the share of beds offered to it."""
    loc = dim_locality.select(F.col("id").alias("id_localidade"), *REGION)
    grouped = capacity.join(loc, "id_localidade").groupBy(*REGION).agg(
        F.count(F.lit(1)).alias("n_facilities"),
        F.count_if(F.col("atende_sus")).alias("n_public"),
        F.sum("leitos").alias("_b"),
        F.sum("leitos_sus").alias("_bs"),
    )
    return grouped.select(
        F.col("municipio_cod_correios").cast("int"), "regiao_nome", "regiao_descricao",
        F.col("n_facilities").cast("bigint"), F.col("n_public").cast("bigint"),
        (F.col("n_public").cast("double") / F.col("n_facilities").cast("double")).alias("public_share"),
        F.when(F.col("_b") > 0, F.col("_bs").cast("double") / F.col("_b").cast("double")).alias("public_bed_share"),
    )
