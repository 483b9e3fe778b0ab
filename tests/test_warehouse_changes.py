"""What later months, changed lists and odd values do to a stored warehouse."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fixture_data import ACCREDITATION_ROWS, FACILITY_ROWS, T0, raw_inputs
from sanitas.functions.text import valid_period
from sanitas.operators.scope import with_municipality
from sanitas.plans import dimensions as D
from sanitas.plans import facts as FX
from sanitas.plans import load as L
from sanitas.sources.raw import ACCREDITATIONS, FACILITIES

FACT = "fact_estabelecimentos_capacidades"


def _facilities(spark, *later):
    """The made-up registry, with facility 1 written again at the given delays."""
    again = [FACILITY_ROWS[0][:-1] + (T0 + delay,) for delay in later]
    return spark.createDataFrame([*FACILITY_ROWS, *again], FACILITIES)


def test_changed_locality_becomes_a_new_row(spark, scratch):
    raw = raw_inputs(spark)
    L.warehouse_build(spark, raw, "2024/02", scratch)
    grown = raw.localities.withColumn("bairro_popalacao", F.col("bairro_popalacao") + F.when(F.col("bairro_cod_correios") == 1, 5).otherwise(0))
    L.warehouse_month_append(spark, replace(raw, localities=grown), "2024/03", scratch)
    rows = L.read_warehouse(spark, scratch)["dim_localidades"].where("bairro_cod_correios = 1").collect()
    assert sorted(row.bairro_popalacao for row in rows) == [100, 105]


def test_appended_facts_keep_records_with_equal_attributes_apart(spark, scratch):
    raw = replace(raw_inputs(spark), facilities=_facilities(spark, timedelta(days=1)))
    L.warehouse_build(spark, raw, "2024/02", scratch)
    L.warehouse_month_append(spark, raw, "2024/03", scratch)
    stored = L.read_warehouse(spark, scratch)[FACT].where("cast(periodo as string) = '202403'")
    built = FX.build_month(spark, raw, "2024/03")[FACT]
    assert sorted(r[0] for r in stored.select("id_estabelecimento").collect()) == sorted(
        r[0] for r in built.select("id_estabelecimento").collect()
    )


def test_facility_ids_differ_by_microseconds_and_ignore_the_time_zone(spark):
    rows = with_municipality(_facilities(spark, timedelta(microseconds=1)), raw_inputs(spark).localities)
    ids = sorted(row.id for row in D.dim_facility(rows).collect())
    assert len(set(ids)) == len(ids) == 8
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert sorted(row.id for row in D.dim_facility(rows).collect()) == ids
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_build_does_not_overwrite_other_months(spark, scratch):
    raw = raw_inputs(spark)
    L.warehouse_build(spark, raw, "2024/02", scratch)
    with pytest.raises(ValueError):
        L.warehouse_build(spark, raw, "2024/03", scratch)


def test_period_with_trailing_newline_is_malformed(spark):
    rows = spark.createDataFrame([("2024/03",), ("2024/03\n",), ("2024/13",), (None,)], "p string")
    assert [row[0] for row in rows.select(valid_period("p")).collect()] == [True, False, False, False]


def test_placeholder_can_be_matched_exactly(spark):
    rows = spark.createDataFrame(ACCREDITATION_ROWS, ACCREDITATIONS)
    names = {row.codigo: row.descricao for row in D.dim_accreditation(rows, op="=").collect()}
    assert names == {"H1": "CARDIO", "H2": "ONCO", "H3": "DESCONHECIDO"}


def test_bridge_rows_can_be_distinct(spark):
    raw = raw_inputs(spark)
    month = FX.build_month(spark, raw, "2024/03")
    cleaned = L.with_municipality(L.cleanse(raw.facilities, raw.localities, raw.rules).drop(L.MUNICIPALITY), raw.localities)
    every = FX.fact_services(cleaned, raw.services, month[FACT], month)
    once = FX.fact_services(cleaned, raw.services, month[FACT], month, dedupe=True)
    assert once.count() == every.drop("id").distinct().count() < every.count()
