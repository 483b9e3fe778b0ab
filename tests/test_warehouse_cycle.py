"""A stored warehouse over several loads; the registry is made up for the tests."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fixture_data import BED_ROWS, MUN, bed, raw_inputs
from sanitas.plans import load as L

NORTH = (MUN, "North", "Norte")


def _rows(df):
    return sorted(map(str, df.collect()))


def _late(n, month, total, public, year, day):
    return (*bed(n, month, total, public)[:-1], BED_ROWS[0][-1].replace(year=year, month=5, day=day))


def test_one_month_report_prunes_the_others(spark, scratch):
    L.warehouse_build(spark, raw_inputs(spark), "2024/03", scratch, "pruned")
    report = spark.sql(f"SELECT sum(leitos) FROM pruned.{L.CAPACITY} f JOIN pruned.dim_tempos t ON t.id = f.id_tempo WHERE ano = 2024 AND mes = 3")
    assert report.first()[0] == 19
    assert "dynamicpruning" in report._jdf.queryExecution().executedPlan().toString().lower()


def test_stopped_load_leaves_the_named_tables(spark, scratch, monkeypatch):
    raw, write = raw_inputs(spark), L.write_table
    L.warehouse_build(spark, raw, "2024/02", scratch, "stopped")
    names = [*L.WAREHOUSE_SCHEMAS, L.LOCALITY_MONTHS]
    before = {name: _rows(spark.table(f"stopped.{name}")) for name in names}
    grown = replace(raw, localities=raw.localities.withColumn("bairro_popalacao", F.col("bairro_popalacao") + 5))
    for stop in (4, 14, 22):
        left = iter(range(stop))

        def write_some(*args, **kwargs):
            next(left)
            write(*args, **kwargs)

        monkeypatch.setattr(L, "write_table", write_some)
        with pytest.raises(StopIteration):
            L.warehouse_month_append(spark, grown, "2024/03", scratch, "stopped")
        L.register_warehouse(spark, "stopped", scratch)
        assert {name: _rows(spark.table(f"stopped.{name}")) for name in names} == before
    monkeypatch.setattr(L, "write_table", write)
