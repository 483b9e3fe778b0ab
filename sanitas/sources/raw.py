"""Typed readers for the raw inputs.

Every raw table is read with a declared schema, so a file whose column types
drift fails loudly instead of changing the meaning of a query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

FACILITIES = T.StructType([
    T.StructField("co_unidade", _S),
    T.StructField("co_cnes", _S),
    T.StructField("no_razao_social", _S),
    T.StructField("no_fantasia", _S),
    T.StructField("no_logradouro", _S),
    T.StructField("nu_endereco", _S),
    T.StructField("no_complemento", _S),
    T.StructField("co_cep", _S),
    T.StructField("nu_latitude", T.DecimalType(18, 12)),
    T.StructField("nu_longitude", T.DecimalType(18, 12)),
    T.StructField("no_bairro", _S),
    T.StructField("tipo_estabelecimento", _S),
    T.StructField("tipo_prestador", _S),
    T.StructField("atende_sus", _S),
    T.StructField("dt_atualizacao", T.TimestampType()),
])

BEDS = T.StructType([
    T.StructField("co_unidade", _S),
    T.StructField("competencia", _S),
    T.StructField("co_leito", _S),
    T.StructField("co_tipo_leito", _S),
    T.StructField("qt_exist", T.IntegerType()),
    T.StructField("qt_sus", T.IntegerType()),
    T.StructField("dt_atualizacao", T.TimestampType()),
])

SERVICES = T.StructType([
    T.StructField("co_unidade", _S),
    T.StructField("co_servico", _S),
    T.StructField("ds_servico_especializado", _S),
    T.StructField("ambulatorial_sus", _S),
    T.StructField("ambulatorial", _S),
    T.StructField("hospitalar_sus", _S),
    T.StructField("hospitalar", _S),
])

ACCREDITATIONS = T.StructType([
    T.StructField("co_unidade", _S),
    T.StructField("co_habilitacao", _S),
    T.StructField("no_habilitacao", _S),
])

LOCALITIES = T.StructType([
    T.StructField("bairro_cod_correios", T.LongType()),
    T.StructField("municipio_cod_correios", T.LongType()),
    T.StructField("municipio_nome", _S),
    T.StructField("regiao_nome", _S),
    T.StructField("regiao_descricao", _S),
    T.StructField("bairro_nome", _S),
    T.StructField("bairro_area_ha", T.DecimalType(12, 2)),
    T.StructField("bairro_popalacao", T.IntegerType()),
    T.StructField("bairro_renda_media", T.DecimalType(12, 2)),
])

RULES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("municipio_cod_correios", T.LongType()),
    T.StructField("from_value", _S),
    T.StructField("qualifier", _S),
    T.StructField("to_value", _S),
    T.StructField("acao", _S),
])

TOPOLOGIES = T.StructType([
    T.StructField("arquivo", _S),
    T.StructField("municipio_cod_correios", T.LongType()),
    T.StructField("conteudo", _S),
    T.StructField("modificado_em", T.TimestampType()),
])

NEIGHBOURHOOD_CENTRES = T.StructType([
    T.StructField("bairro_cod_correios", T.LongType()),
    T.StructField("latitude", T.DecimalType(18, 12)),
    T.StructField("longitude", T.DecimalType(18, 12)),
])

MAP_PLACEMENTS = T.StructType([
    T.StructField("arquivo", _S),
    T.StructField("longitude_origem", T.DecimalType(18, 12)),
    T.StructField("latitude_origem", T.DecimalType(18, 12)),
    T.StructField("graus_por_x", T.DecimalType(18, 12)),
    T.StructField("graus_por_y", T.DecimalType(18, 12)),
])

SCHEMAS: dict[str, T.StructType] = {
    "estabelecimentos": FACILITIES,
    "rl_estab_complementar": BEDS,
    "estabelecimentos_servicos": SERVICES,
    "estabelecimentos_habilitacoes": ACCREDITATIONS,
    "localidades": LOCALITIES,
    "regras_bairro": RULES,
    "topologias": TOPOLOGIES,
    "bairros_coordenadas": NEIGHBOURHOOD_CENTRES,
    "topologias_georreferencia": MAP_PLACEMENTS,
}


def table_path(folder: str, name: str) -> str:
    """Path of raw table ``name`` inside ``folder`` (one Parquet dataset each)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class RawInputs:
    """The raw tables one warehouse run reads, as lazy DataFrames."""

    facilities: DataFrame
    beds: DataFrame
    services: DataFrame
    accreditations: DataFrame
    localities: DataFrame
    rules: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RawInputs":
        return cls(
            facilities=read_raw(spark, "estabelecimentos", folder),
            beds=read_raw(spark, "rl_estab_complementar", folder),
            services=read_raw(spark, "estabelecimentos_servicos", folder),
            accreditations=read_raw(spark, "estabelecimentos_habilitacoes", folder),
            localities=read_raw(spark, "localidades", folder),
            rules=read_raw(spark, "regras_bairro", folder),
        )
