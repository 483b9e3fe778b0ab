"""The hand-worked registry, end to end."""

import pytest
from pyspark.sql import functions as F

from fixture_data import raw_inputs, unit
from sanitas.functions.keys import UUID_PATTERN
from sanitas.plans import beds as B
from sanitas.plans import facts as FX
from sanitas.plans import registry as G
from sanitas.plans import reports as RP

PERIOD = "2024/03"


@pytest.fixture(scope="module")
def raw(spark):
    return raw_inputs(spark)


@pytest.fixture(scope="module")
def month(spark, raw):
    return FX.build_month(spark, raw, PERIOD)


def test_cleanse_outcomes(raw):
    cleaned = {r.co_unidade: r.no_bairro for r in G.registry_cleanse(raw.facilities, raw.localities, raw.rules).collect()}
    assert cleaned[unit(1)] == "Alfa"
    assert cleaned[unit(2)] == "Béta"  # two hops
    assert cleaned[unit(3)] == "Alfa"  # qualified rule
    assert cleaned[unit(4)] == "CITY"  # wrong street number
    assert cleaned[unit(5)] == "Gma"  # broken rule writes an unknown name
    assert unit(6) not in cleaned  # deleted
    assert cleaned[unit(7)] is None  # NULL survives the delete
    assert cleaned[unit(8, "888001")] == "ALFA"  # out of scope, unchanged


def test_dimension_sizes(month):
    assert month["dim_servicos"].count() == 3
    assert month["dim_tipos_estabelecimentos"].count() == 3
    assert month["dim_tipos_prestadores"].count() == 3
    assert month["dim_estabelecimentos"].count() == 6
    acc = {(r.codigo, r.descricao) for r in month["dim_habilitacoes"].collect()}
    assert acc == {("H1", "DESCONHECIDO"), ("H2", "ONCO"), ("H3", "NÃO ACHOU")}


def test_ids_are_uuid_shaped_and_unique(month):
    for name, df in month.tables.items():
        ids = [r.id for r in df.select("id").collect()]
        assert len(ids) == len(set(ids)), name
        assert df.where(~F.col("id").rlike(UUID_PATTERN)).count() == 0, name


def test_capacity_fact(month):
    cap = month["fact_estabelecimentos_capacidades"]
    fac = month["dim_estabelecimentos"].select(F.col("id").alias("id_estabelecimento"), "codigo_unidade")
    rows = {r.codigo_unidade: (r.leitos, r.leitos_sus, r.atende_sus) for r in cap.join(fac, "id_estabelecimento").collect()}
    assert rows == {unit(1): (15, 6, True), unit(2): (None, None, False), unit(3): (4, None, False)}


def test_bridges(month):
    assert month["fact_estabelecimentos_servicos"].count() == 4
    assert month["fact_estabelecimentos_habilitacoes"].count() == 3


def test_region_profile(month):
    rows = {r.regiao_nome: r for r in RP.region_profile(month["dim_localidades"]).collect()}
    north, south = rows["North"], rows["South"]
    assert (float(north.area_ha), north.populacao, north.renda_media, north.poder_aquisitivo) == (40.0, 400, 3.0, 1200.0)
    assert (float(south.area_ha), south.populacao, south.renda_media, south.poder_aquisitivo) == (5.0, 50, 1.5, 75.0)


def test_region_provider_profile_weighs_by_rows(month):
    args = (month["fact_estabelecimentos_capacidades"], month["dim_localidades"], month["dim_tipos_prestadores"])
    (row,) = RP.region_provider_profile(*args).collect()
    assert (row.regiao_nome, row.tipo_prestador, row.n_facilities) == ("North", "Public", 3)
    assert (float(row.area_ha), row.populacao) == (50.0, 500)
    assert row.renda_media == pytest.approx(2.666667, abs=1e-6)
    assert row.poder_aquisitivo == pytest.approx(1333.333333, abs=1e-6)
    counts = [(r.regiao_nome, r.tipo_prestador, r.n_facilities) for r in RP.region_provider_counts(*args).collect()]
    assert counts == [("North", "Public", 3)]


def test_bed_totals_by_facility(raw):
    rows = {r.co_unidade: (r.leitos, r.leitos_sus) for r in
            B.bed_totals_by_facility(raw.facilities, raw.beds, raw.localities, PERIOD).collect()}
    assert rows == {unit(1): (15, 6), unit(3): (4, None)}


def test_every_in_scope_row_is_in_fact_or_rejects(spark, raw, month):
    rejects = G.facility_rejects(month.cleaned, raw.localities)
    n_rejected = rejects.agg(F.sum("n_rows")).first()[0]
    reasons = {r.co_unidade: r.reason for r in rejects.collect()}
    assert reasons == {unit(4): "locality", unit(5): "locality", unit(7): "locality"}
    in_scope = month.cleaned.where(F.col("_municipio").isNotNull()).count()
    assert in_scope == n_rejected + 3
