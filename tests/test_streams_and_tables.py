"""Streams end where the batch jobs are; stored tables survive reruns."""

import pytest
from pyspark.sql import functions as F

from fixture_data import BED_ROWS, T0, raw_inputs
from sanitas.plans import beds as B
from sanitas.plans import load as L
from sanitas.sources.raw import BEDS, read_raw
from sanitas.sources.store import PartitionedVersions
from sanitas.streaming import feeds


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_stream_latest_counts_equal_batch_and_restart(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    root, ckpt = f"{scratch}/latest", f"{scratch}/ckpt"
    first = feeds.latest_bed_counts(spark, folder, root, ckpt)
    batch = B.latest_bed_counts(read_raw(spark, "rl_estab_complementar", folder))
    assert _rows(first) == _rows(batch)
    again = feeds.latest_bed_counts(spark, folder, root, ckpt)  # restart: nothing new, nothing doubled
    assert _rows(again) == _rows(batch)


def test_stream_totals_and_late_rows_equal_batch(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    beds = read_raw(spark, "rl_estab_complementar", folder)
    totals = feeds.monthly_bed_totals(spark, folder, f"{scratch}/t", f"{scratch}/tc")
    assert _rows(totals) == _rows(B.bed_trend_by_month(B.latest_bed_counts(beds)))
    late = feeds.late_arrivals(spark, folder, f"{scratch}/l", f"{scratch}/lc", 30)
    late_again = feeds.late_arrivals(spark, folder, f"{scratch}/l", f"{scratch}/lc", 30)
    assert _rows(late) == _rows(B.late_bed_rows(beds, 30)) == _rows(late_again)


def test_stream_resumes_and_leaves_untouched_months_alone(spark, scratch):
    """Three files of made-up bed lines; the last arrives after a stop."""
    folder, root, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    table = f"{folder}/rl_estab_complementar.parquet"
    later = ("9990010000001", "2024/03", "01", "1", 50, 5, T0.replace(year=2025))

    def arrive(*rows):
        spark.createDataFrame(rows, BEDS).coalesce(1).write.mode("append").parquet(table)

    arrive(*BED_ROWS[:3])
    arrive(*BED_ROWS[3:])
    feeds.monthly_bed_totals(spark, folder, root, ckpt, files=1)
    store = PartitionedVersions(spark, f"{root}/totals", "competencia", feeds.TOTALS)
    before = store.parts()
    arrive(later)
    totals = feeds.monthly_bed_totals(spark, folder, root, ckpt, files=1)
    assert _rows(totals) == _rows(B.bed_trend_by_month(B.latest_bed_counts(read_raw(spark, "rl_estab_complementar", folder))))
    after = store.parts()
    assert max(before.values()) == 1 and after == {"2024/02": before["2024/02"], "2024/03": 2}


def test_waiting_files_are_merged_at_once(spark, scratch):
    """A made-up backlog of many files writes each month once, and a later file only adds to it."""
    table = f"{scratch}/in/rl_estab_complementar.parquet"
    lines = [(f"99900100000{i:02d}", "2024/03", "01", "1", i, 1, T0) for i in range(70)]
    spark.createDataFrame(spark.sparkContext.parallelize(lines, 70), BEDS).write.parquet(table)
    for version in (0, 1):
        totals = feeds.monthly_bed_totals(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt")
        assert _rows(totals) == _rows(B.bed_trend_by_month(B.latest_bed_counts(read_raw(spark, "rl_estab_complementar", f"{scratch}/in"))))
        assert PartitionedVersions(spark, f"{scratch}/out/totals", "competencia", feeds.TOTALS).parts() == {"2024/03": version}
        feeds.latest_bed_counts(spark, f"{scratch}/in", f"{scratch}/counts", f"{scratch}/counts-ckpt")
        assert PartitionedVersions(spark, f"{scratch}/counts/latest", "competencia", BEDS).parts() == {"2024/03": version}
        spark.createDataFrame(lines[:1], BEDS).coalesce(1).write.mode("append").parquet(table)


def test_build_rerun_and_append(spark, scratch):
    raw = raw_inputs(spark)
    root = f"{scratch}/wh"
    first = dict(_rows(L.warehouse_build(spark, raw, "2024/03", root)))
    ids = _rows(L.read_warehouse(spark, root)["fact_estabelecimentos_capacidades"], ["id"])
    again = dict(_rows(L.warehouse_build(spark, raw, "2024/03", root)))
    assert first == again
    assert ids == _rows(L.read_warehouse(spark, root)["fact_estabelecimentos_capacidades"], ["id"])

    root2 = f"{scratch}/wh2"
    L.warehouse_build(spark, raw, "2024/02", root2)
    added = {r.table_name: (r.n_rows, r.n_added) for r in L.warehouse_month_append(spark, raw, "2024/03", root2).collect()}
    assert added["dim_tempos"] == (2, 1)
    assert added["dim_estabelecimentos"][1] == 0
    assert added["fact_estabelecimentos_capacidades"][1] == 3
    repeat = {r.table_name: r.n_added for r in L.warehouse_month_append(spark, raw, "2024/03", root2).collect()}
    assert set(repeat.values()) == {0}
    facts = L.read_warehouse(spark, root2)["fact_estabelecimentos_capacidades"]
    assert {r.periodo: r.n for r in facts.groupBy("periodo").agg(F.count(F.lit(1)).alias("n")).collect()} == {
        "202402": 3, "202403": 3}
