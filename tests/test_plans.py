"""Physical plans: no row-at-a-time Python, no Cartesian products, bed
filters pushed into the scan, partial aggregation before bed shuffles."""
from sanitas import jobs
from sanitas.plans import beds as B
from sanitas.plans.facts import build_month, service_links
from sanitas.sources.raw import read_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_python_or_cartesian(spark, data_root):
    plan = _plan(jobs.facility_counts_from_raw(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_bed_month_filter_reaches_the_scan(spark, data_root):
    beds = read_raw(spark, "rl_estab_complementar", f"{data_root}/sf0.001")
    plan = _plan(B.bed_totals(beds, "x", "2024/03"))
    assert "PushedFilters: [IsNotNull(co_unidade), IsNotNull(competencia), EqualTo(co_unidade,x), EqualTo(competencia,2024/03)]" in plan
    assert "ReadSchema: struct<co_unidade:string,competencia:string,qt_exist:int,qt_sus:int>" in plan


def test_latest_counts_aggregate_before_the_shuffle(spark, data_root):
    beds = read_raw(spark, "rl_estab_complementar", f"{data_root}/sf0.001")
    plan = _plan(B.latest_bed_counts(beds))
    # The struct max runs as a partial aggregate on the map side, so repeated
    # and restated lines of one key leave each task as a single row.
    exchange = plan.index("Exchange hashpartitioning(co_unidade")
    assert "partial_max(struct(dt_atualizacao" in plan[exchange:]
    assert "Window" not in plan


def test_small_lists_are_broadcast_to_the_registry(spark, data_root):
    plan = _plan(jobs.registry_cleanse(spark, f"{data_root}/sf0.01"))
    assert plan.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in plan


def test_provider_types_are_broadcast_to_the_fact(spark, data_root):
    plan = _plan(jobs.region_provider_counts(spark, f"{data_root}/sf0.001"))
    joins = [line for line in plan.splitlines() if "Join [id_tipo_prestador" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_single_units_are_looked_up_without_reading_the_table(spark, data_root, scratch):
    beds = read_raw(spark, "rl_estab_complementar", f"{data_root}/sf0.01")
    stored = B.store_for_lookups(beds, f"{scratch}/beds", files=16)
    asked = beds.where("competencia = '2024/03'").orderBy("dt_atualizacao").first().co_unidade
    found = B.bed_rows(stored, asked, "2024/03")
    rows = found.collect()
    assert sorted(map(str, rows)) == sorted(map(str, B.bed_rows(beds, asked, "2024/03").collect())) != []
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    read = scan.metrics().apply("numOutputRows").value()
    assert len(rows) <= read < beds.count() / 8
