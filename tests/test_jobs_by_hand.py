"""Jobs over a stored folder of the hand-worked registry, with results worked by hand."""

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from fixture_data import FACILITY_ROWS, MUN, raw_inputs, unit
from sanitas import jobs
from sanitas.plans import beds as B
from sanitas.sources.raw import BEDS, FACILITIES, TOPOLOGIES, table_path


def _map() -> str:
    """A made-up map: two squares with a common side; only the first is a listed region."""
    arcs = [[[1, 0], [0, 1]], [[1, 1], [-1, 0], [0, -1], [1, 0]], [[1, 1], [1, 0], [0, -1], [-1, 0]]]
    named = [("North", [[0, 1]]), ("Harbour", [[0, 2]])]
    geometries = [
        {"type": "Polygon", "arcs": rings, "properties": {"Nome da Região": name, "Descrição da Região": name.lower()}}
        for name, rings in named
    ]
    return json.dumps({
        "type": "Topology", "arcs": arcs, "transform": {"scale": [2.0, 1.0], "translate": [10.0, 0.0]},
        "objects": {"regioes": {"type": "GeometryCollection", "geometries": geometries}},
    })


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("raw"))
    raw = raw_inputs(spark)
    tables = {
        "estabelecimentos": raw.facilities, "rl_estab_complementar": raw.beds,
        "estabelecimentos_servicos": raw.services, "estabelecimentos_habilitacoes": raw.accreditations,
        "localidades": raw.localities, "regras_bairro": raw.rules,
        "topologias": spark.createDataFrame([("map.json", MUN, _map(), None)], TOPOLOGIES),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(table_path(path, name))
    return path


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _names(df):
    return {int(r.co_unidade[6:]): r.no_bairro for r in df.collect()}


def test_each_kind_of_rule_alone(spark, folder):
    raw_names = {int(r[0][6:]): r[10] for r in FACILITY_ROWS}
    assert _names(jobs.apply_aliases(spark, folder)) == raw_names | {1: "Alfa", 2: "Béta", 5: "Gma"}
    assert _names(jobs.apply_qualified_aliases(spark, folder)) == raw_names | {3: "Alfa"}
    assert _names(jobs.delete_rows(spark, folder)) == {n: name for n, name in raw_names.items() if n != 6}


def test_names_are_listed_in_order(spark, folder):
    assert _rows(jobs.neighbourhood_names(spark, folder)) == [
        (MUN, name) for name in ("ALFA", "BETA", "CITY", "GAMMA", "OUTSIDE", None)
    ]
    assert _rows(jobs.approx_distinct_spellings(spark, folder)) == [(MUN, 5)]


def test_postcode_points_at_its_most_frequent_neighbourhood(spark, folder):
    assert _rows(jobs.impute_neighbourhood_from_postcode(spark, folder)) == [(MUN, "90000", 1, "Alfa", 2, 3)]


def test_replaced_accreditation_names_are_listed(spark, folder):
    assert set(_rows(jobs.accreditation_sentinel_audit(spark, folder))) == {
        ("H1", "CARDIO", True, 1), ("H2", "ONCO", False, 1), ("H3", "NÃO ACHOU", False, 1),
    }


def test_periods_come_from_well_formed_months(spark, folder):
    assert {(r.ano, r.mes) for r in jobs.dim_period(spark, folder).collect()} == {(2024, 2), (2024, 3)}


def test_preview_pairs_the_records_of_a_unit(spark, folder):
    from sanitas.operators.scope import with_municipality
    from sanitas.plans.warehouse import facility_preview

    newer = FACILITY_ROWS[0][:-1] + (datetime(2024, 2, 1),)
    registry = spark.createDataFrame(FACILITY_ROWS[:3] + [newer], FACILITIES)
    pairs = facility_preview(with_municipality(registry, raw_inputs(spark).localities)).collect()
    assert Counter(p.codigo_unidade for p in pairs) == {unit(1): 4, unit(2): 1, unit(3): 1}
    assert len({p.id for p in pairs}) == 6


def test_region_reports(spark, folder):
    region = (MUN, "North", "Norte")
    assert _rows(jobs.region_profile_with_counts(spark, folder)) == [
        (*region, "Public", Decimal("40.00"), 400, 3.0, 1200.0, 3)
    ]
    assert set(_rows(jobs.region_service_coverage(spark, folder))) == {(*region, "S1", 1, 1, 0), (*region, "S2", 1, 0, 1)}
    assert set(_rows(jobs.region_accreditation_counts(spark, folder))) == {(*region, c, 1) for c in ("H1", "H2", "H3")}
    assert [r.regiao_nome for r in jobs.region_profile(spark, folder).collect()] == ["North", "South"]


def test_built_month_breaks_no_constraint(spark, folder):
    assert _rows(jobs.check_primary_key(spark, folder)) == []
    assert _rows(jobs.check_foreign_key(spark, folder)) == []


def test_estimates_are_exact_on_few_values(spark, folder):
    assert set(_rows(jobs.approx_units_per_month(spark, folder))) == {("2024/02", 2), ("2024/03", 2)}
    lines = spark.createDataFrame([(unit(n), "2024/03", "01", "1", n, 0, None) for n in range(1, 11)], BEDS)
    assert _rows(B.approx_bed_quantiles(lines, "2024/03")) == [("1", 10, 5, 9)]


def test_map_regions_meet_the_locality_list(spark, folder):
    assert set(_rows(jobs.topology_regions(spark, folder))) == {
        ("map.json", MUN, 0, "North", "north", 1), ("map.json", MUN, 1, "Harbour", "harbour", 1),
    }
    assert set(_rows(jobs.topology_region_bounds(spark, folder))) == {
        ("map.json", 0, 10.0, 0.0, 12.0, 1.0), ("map.json", 1, 12.0, 0.0, 14.0, 1.0),
    }
    assert set(_rows(jobs.topology_unmatched_regions(spark, folder))) == {
        (MUN, "Harbour", "map_only"), (MUN, "South", "list_only"),
    }
    assert set(_rows(jobs.region_map_table(spark, folder))) == {
        ("map.json", 0, "North", "north", Decimal("40.00"), 400, 3.0, 1200.0),
        ("map.json", 1, "Harbour", "harbour", None, None, None, None),
    }


def test_rejected_rows_are_counted_by_reason(spark, folder):
    found = {(r.table_name, r.reason): r.n_rows for r in jobs.raw_ingest_validation(spark, folder).collect()}
    assert all(n > 0 for n in found.values())
    assert not any(table == "estabelecimentos_habilitacoes" for table, _ in found)


def test_bed_lines(spark, folder):
    # Unit 1 sent 10 and 5 beds for one code at the same instant: the larger line counts as the latest.
    assert set(_rows(jobs.latest_bed_counts(spark, folder).select("co_unidade", "competencia", "qt_exist", "qt_sus"))) == {
        (unit(1), "2024/03", 10, 6), (unit(3), "2024/03", 4, None), (unit(1), "2024/02", 99, 99), (unit(2), "2024/02", 7, 7)}
    assert set(_rows(jobs.bed_trend_by_month(spark, folder))) == {("999001", "2024/02", 2, 2, 106, 106), ("999001", "2024/03", 2, 2, 14, 6)}
    assert set(_rows(jobs.bed_month_over_month_change(spark, folder))) == {
        (unit(1), "2024/02", 99, None, None), (unit(1), "2024/03", 10, 99, -89), (unit(2), "2024/02", 7, None, None), (unit(3), "2024/03", 4, None, None)}
    assert sorted(r.qt_exist for r in jobs.bed_rows(spark, folder).collect()) == [5, 10]
    assert _rows(jobs.bed_totals(spark, folder)) == [(unit(1), 15, 6, "2024/03")]


def test_late_lines_are_counted_after_the_grace_period(spark):
    # March ends on the first of April; 30 days later is the first of May.
    times = [datetime(2024, 5, 1), datetime(2024, 5, 1, 0, 0, 1), datetime(2024, 3, 2)]
    lines = spark.createDataFrame([(unit(1), "2024/03", "01", "1", 1, 0, at) for at in times], BEDS)
    assert _rows(B.late_bed_rows(lines, 30)) == [("2024/03", 3, 1, pytest.approx(1 / 3))]


def test_registry_inspection(spark, folder):
    from sanitas.plans import registry

    assert set(_rows(jobs.unmatched_neighbourhoods(spark, folder))) == {(MUN, "CITY", 1, 1), (MUN, "Gma", 1, 1), (MUN, None, 1, 1)}
    assert _rows(jobs.service_description_conflicts(spark, folder)) == [("S2", 2, 2)]
    first, newer = FACILITY_ROWS[0], FACILITY_ROWS[0][:-1] + (datetime(2024, 2, 1),)
    rows = spark.createDataFrame([*FACILITY_ROWS, first, newer], FACILITIES)
    assert _rows(registry.duplicate_facility_records(rows)) == [(unit(1), 3, 2, 2)]
    lines = spark.createDataFrame([(unit(77), "2024/03", "01", "1", 1, 0, None)] * 2 + [(unit(1), "2024/03", "01", "1", 1, 0, None)], BEDS)
    assert _rows(registry.orphan_detail_rows(rows, {"beds": lines})) == [("beds", unit(77), 2)]


def test_orphan_rows_hold_no_list_of_units(spark):
    from sanitas.plans import registry

    units, beds, services = (spark.createDataFrame([(u,) for u in found], "co_unidade string") for found in (["a", "a", None], ["a", "b", "b"], ["b", "c", None]))
    found = registry.orphan_detail_rows(units, {"beds": beds, "services": services})
    assert set(_rows(found)) == {("beds", "b", 2), ("services", "b", 1), ("services", "c", 1), ("services", None, 1)}
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_month_indicators(spark, folder):
    north, south = (MUN, "North", "Norte"), (MUN, "South", "Sul")
    assert set(_rows(jobs.region_bed_supply(spark, folder))) == {(*north, 3, 19, 6, 400, 47.5), (*south, 0, 0, 0, 50, 0.0)}
    assert _rows(jobs.region_public_service_share(spark, folder)) == [(*north, 3, 1, pytest.approx(1 / 3), pytest.approx(6 / 19))]
    assert _rows(jobs.provider_type_share_by_region(spark, folder)) == [(*north, "Public", 3, 1.0)]
    density = {r.bairro_nome: tuple(r)[2:] for r in jobs.neighbourhood_facility_density(spark, folder).collect()}
    assert density == {"Alfa": (2, 20.0, 200.0), "Béta": (1, pytest.approx(10 / 3), pytest.approx(100 / 3)), "Gama": (0, 0.0, 0.0)}
    assert set(_rows(jobs.region_capacity_history(spark, folder))) == {
        ("2024/02", *north, 3, 106, 106, None), ("2024/03", *north, 3, 14, 6, -92)}


def test_rejected_rows_are_set_apart_with_reasons(spark, scratch):
    from sanitas.plans.ingest import raw_ingest_validation

    good = (unit(1), "2024/03", "01", "1", 4, 2, None)
    bad = [(unit(1), "2024-03", "01", "1", 4, 2, None), ("12", "2024/03", "01", "1", -1, 2, None)]
    table = "rl_estab_complementar"
    counts = raw_ingest_validation({table: spark.createDataFrame([good, good, *bad], BEDS)}, f"{scratch}/bad", f"{scratch}/good")
    assert {r.reason: r.n_rows for r in counts.collect()} == {"period": 1, "unit_code": 1, "negative": 1, "public_over_total": 1}
    assert _rows(spark.read.parquet(f"{scratch}/good/{table}")) == [good, good]
    apart = {r.competencia: sorted(r.reasons) for r in spark.read.parquet(f"{scratch}/bad/{table}").collect()}
    assert apart == {"2024-03": ["period"], "2024/03": ["negative", "public_over_total", "unit_code"]}


def test_created_tables_are_filled_by_a_build(spark, scratch):
    from sanitas.operators.topology import parse_documents, regions
    from sanitas.plans import load

    created = load.create_warehouse(spark, "filled", f"{scratch}/empty")
    assert {r.table_name for r in created.collect()} == set(load.WAREHOUSE_SCHEMAS)
    assert all(spark.table(f"filled.{name}").count() == 0 for name in load.WAREHOUSE_SCHEMAS)
    counts = load.warehouse_build(spark, raw_inputs(spark), "2024/03", f"{scratch}/full", database="filled")
    load.create_warehouse(spark, "filled", f"{scratch}/empty")
    assert all(spark.table(f"filled.{r.table_name}").count() == r.n_rows for r in counts.collect())

    maps = regions(parse_documents(spark.createDataFrame([("map.json", MUN, _map(), None)], TOPOLOGIES)))
    written = load.dashboard_refresh(spark, load.read_month(spark, f"{scratch}/full", "2024/03"), maps, f"{scratch}/board")
    assert dict(_rows(written)) == {"region_profile": 2, "region_provider_profile": 1, "region_provider_counts": 1, "region_map_table": 2}
    board = load.read_dashboard(spark, f"{scratch}/board")
    assert _rows(board["region_provider_counts"]) == [(MUN, "North", "Norte", "Public", 3)]
    # Alfa, twice, and Béta, once, hold the three capacity rows.
    assert _rows(board["region_provider_profile"]) == [
        (MUN, "North", "Norte", "Public", Decimal("50.00"), 500, pytest.approx(8 / 3), pytest.approx(500 * 8 / 3), 3)]
