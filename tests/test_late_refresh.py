"""Late bed lines and the capacity fact; the registry is made up for the tests."""

from fixture_data import BED_ROWS, bed, raw_inputs
from sanitas.plans import facts as FX
from sanitas.plans.late_refresh import monthly_capacity, refresh_capacity
from sanitas.plans.load import warehouse_build
from sanitas.sources.raw import BEDS

FACT = "fact_estabelecimentos_capacidades"


def _rows(df):
    return sorted(map(str, df.collect()))


def test_late_lines_refresh_only_their_months(spark, scratch):
    raw = raw_inputs(spark)
    built = FX.build_month(spark, raw, "2024/03")
    members = FX.capacity_members(built.cleaned, built.tables)
    store = monthly_capacity(spark, scratch)
    early = spark.createDataFrame(BED_ROWS, BEDS)
    refresh_capacity(store, members, early, early)
    loaded = store.parts()
    assert _rows(store.read({"2024/03": loaded["2024/03"]}).drop("competencia")) == _rows(built[FACT])

    # The late lines correct March, add April and carry one malformed month.
    late = spark.createDataFrame([bed(1, "2024/03", 3, 1), bed(2, "2024/04", 8, 8), bed(2, "2024-05", 1, 1)], BEDS)
    every = early.unionByName(late)
    report = {r.competencia: tuple(r)[1:] for r in refresh_capacity(store, members, every, late).collect()}
    assert report == {"2024/03": (1, 19, 22), "2024/04": (1, None, 8)}
    after = store.parts()
    assert after["2024/02"] == loaded["2024/02"] and after["2024/03"] > loaded["2024/03"]
    march = store.read({"2024/03": after["2024/03"]})
    assert {r.id for r in march.collect()} == {r.id for r in built[FACT].collect()}

    again = {r.competencia: tuple(r)[1:] for r in refresh_capacity(store, members, every, late).collect()}
    assert again == {"2024/03": (1, 22, 22), "2024/04": (1, 8, 8)}
    assert _rows(store.read(store.parts())) == _rows(store.read(after))


def test_built_tables_can_be_selected_by_name(spark, scratch):
    raw = raw_inputs(spark)
    counts = warehouse_build(spark, raw, "2024/03", f"{scratch}/first", database="named")
    for name, n in counts.collect():
        assert spark.sql(f"SELECT * FROM named.{name}").count() == n
    # A later build elsewhere takes the names over.
    warehouse_build(spark, raw, "2024/02", f"{scratch}/second", database="named")
    months = spark.sql(f"SELECT DISTINCT periodo FROM named.{FACT}").collect()
    assert [str(r.periodo) for r in months] == ["202402"]
