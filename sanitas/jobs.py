"""Ready-to-run jobs: each takes a Spark session and a folder of raw tables
and returns the job's result as a DataFrame.

Jobs that need a reporting month use :data:`sanitas.DEFAULT_PERIOD` unless the
underlying plan function is called directly with another one.  Jobs that write
tables put them under :func:`sanitas.sources.store.output_root`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas import DEFAULT_GRACE_DAYS, DEFAULT_PERIOD
from sanitas.operators import integrity as I
from sanitas.operators import rules as R
from sanitas.plans import beds as B
from sanitas.plans import dimensions as D
from sanitas.plans import facts as FX
from sanitas.plans import registry as G
from sanitas.plans import reports as RP
from sanitas.sources.raw import RawInputs, read_raw


def _raw(spark: SparkSession, folder: str) -> RawInputs:
    return RawInputs.load(spark, folder)


def _cleaned(raw: RawInputs) -> DataFrame:
    return R.cleanse(raw.facilities, raw.localities, raw.rules).checkpoint()


def _month(spark: SparkSession, folder: str, period: str = DEFAULT_PERIOD) -> FX.MonthModel:
    return FX.build_month(spark, _raw(spark, folder), period)


# Cleansing -----------------------------------------------------------------

def registry_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return G.registry_cleanse(raw.facilities, raw.localities, raw.rules)


def apply_aliases(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return G.apply_aliases(raw.facilities, raw.localities, raw.rules)


def apply_qualified_aliases(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return G.apply_qualified_aliases(raw.facilities, raw.localities, raw.rules)


def delete_rows(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return G.delete_rows(raw.facilities, raw.localities, raw.rules)


def resolve_rule_chains(spark: SparkSession, folder: str) -> DataFrame:
    return R.rule_chains(read_raw(spark, "regras_bairro", folder))


def neighbourhood_names(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return G.neighbourhood_names(raw.facilities, raw.localities)


def rule_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return R.rule_hits(raw.facilities, raw.localities, raw.rules)


def unmatched_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return G.unmatched_neighbourhoods(_cleaned(raw), raw.localities)


def facility_rejects(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return G.facility_rejects(_cleaned(raw), raw.localities)


def suggest_alias_rules(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return G.suggest_alias_rules(_cleaned(raw), raw.localities)


def neighbourhood_match_model(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.plans.spelling_model import neighbourhood_match_model as propose

    raw = _raw(spark, folder)
    return propose(raw.rules, raw.localities, G.unmatched_neighbourhoods(_cleaned(raw), raw.localities))


def impute_neighbourhood_from_postcode(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return G.impute_neighbourhood_from_postcode(_cleaned(raw), raw.localities)


# Dimensions ------------------------------------------------------------------

def dim_accreditation(spark: SparkSession, folder: str) -> DataFrame:
    return D.dim_accreditation(read_raw(spark, "estabelecimentos_habilitacoes", folder))


def dim_service(spark: SparkSession, folder: str) -> DataFrame:
    return D.dim_service(read_raw(spark, "estabelecimentos_servicos", folder))


def dim_facility_type(spark: SparkSession, folder: str) -> DataFrame:
    return D.dim_facility_type(_cleaned(_raw(spark, folder)))


def dim_provider_type(spark: SparkSession, folder: str) -> DataFrame:
    return D.dim_provider_type(_cleaned(_raw(spark, folder)))


def dim_facility(spark: SparkSession, folder: str) -> DataFrame:
    return D.dim_facility(_cleaned(_raw(spark, folder)))


def dim_locality(spark: SparkSession, folder: str) -> DataFrame:
    return D.dim_locality(read_raw(spark, "localidades", folder))


def dim_period(spark: SparkSession, folder: str) -> DataFrame:
    return D.dim_period(spark, beds=read_raw(spark, "rl_estab_complementar", folder))


def facility_preview(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.plans.warehouse import facility_preview as preview

    return preview(_cleaned(_raw(spark, folder)))


def accreditation_sentinel_audit(spark: SparkSession, folder: str) -> DataFrame:
    acc = read_raw(spark, "estabelecimentos_habilitacoes", folder).where(F.col("no_habilitacao").isNotNull())
    return acc.groupBy("co_habilitacao", "no_habilitacao").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "co_habilitacao", "no_habilitacao",
        D.sorts_before_sentinel("no_habilitacao").alias("replaced"), "n_rows",
    )


def service_description_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    svc = read_raw(spark, "estabelecimentos_servicos", folder).where(
        F.col("co_servico").isNotNull() & F.col("ds_servico_especializado").isNotNull()
    )
    per_description = svc.groupBy("co_servico", F.lower("ds_servico_especializado").alias("_d")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_description.groupBy("co_servico")
        .agg(F.count(F.lit(1)).alias("n_descriptions"), F.sum("_n").cast("bigint").alias("n_rows"))
        .where(F.col("n_descriptions") > 1)
    )


# Facts -------------------------------------------------------------------------

def fact_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return _month(spark, folder)["fact_estabelecimentos_capacidades"]


def fact_services(spark: SparkSession, folder: str) -> DataFrame:
    return _month(spark, folder)["fact_estabelecimentos_servicos"]


def fact_accreditations(spark: SparkSession, folder: str) -> DataFrame:
    return _month(spark, folder)["fact_estabelecimentos_habilitacoes"]


# Bed lines -----------------------------------------------------------------------

def _beds(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, "rl_estab_complementar", folder)


def _busiest(spark: SparkSession, beds: DataFrame) -> str:
    row = B.busiest_unit(beds).first()
    return row["co_unidade"] if row else ""


def bed_rows(spark: SparkSession, folder: str) -> DataFrame:
    beds = _beds(spark, folder)
    return B.bed_rows(beds, _busiest(spark, beds), DEFAULT_PERIOD)


def bed_totals(spark: SparkSession, folder: str) -> DataFrame:
    beds = _beds(spark, folder)
    return B.bed_totals(beds, _busiest(spark, beds), DEFAULT_PERIOD)


def bed_totals_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return B.bed_totals_by_facility(raw.facilities, raw.beds, raw.localities, DEFAULT_PERIOD)


def latest_bed_counts(spark: SparkSession, folder: str) -> DataFrame:
    return B.latest_bed_counts(_beds(spark, folder))


def bed_trend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return B.bed_trend_by_month(B.latest_bed_counts(_beds(spark, folder)))


def bed_month_over_month_change(spark: SparkSession, folder: str) -> DataFrame:
    return B.bed_month_over_month_change(B.latest_bed_counts(_beds(spark, folder)))


def late_bed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return B.late_bed_rows(_beds(spark, folder), DEFAULT_GRACE_DAYS)


def approx_units_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return B.approx_units_per_month(_beds(spark, folder))


def approx_bed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return B.approx_bed_quantiles(B.latest_bed_counts(_beds(spark, folder)), DEFAULT_PERIOD)


def approx_distinct_spellings(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.operators.scope import MUNICIPALITY, in_scope

    raw = _raw(spark, folder)
    rows = in_scope(raw.facilities, raw.localities).where(F.col("no_bairro").isNotNull())
    return rows.groupBy(F.col(MUNICIPALITY).cast("int").alias("municipio_cod_correios")).agg(
        F.approx_count_distinct("no_bairro", 0.01).cast("bigint").alias("n_spellings")
    )


# Integrity ------------------------------------------------------------------------

def _stored_month(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The default period's ten tables, written once, so that a check reads rows
    instead of computing them again for every constraint."""
    from sanitas.plans.load import stage_month
    from sanitas.sources.store import shared_scratch

    raw = _raw(spark, folder)
    return stage_month(spark, raw, DEFAULT_PERIOD, _cleaned(raw), shared_scratch(spark, "checked-month"))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return I.check_primary_key(_stored_month(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return I.check_foreign_key(_stored_month(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return I.check_not_null(_stored_month(spark, folder))


def check_length(spark: SparkSession, folder: str) -> DataFrame:
    return I.check_length(_stored_month(spark, folder))


def natural_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return I.natural_key_duplicates(_stored_month(spark, folder))


def duplicate_facility_records(spark: SparkSession, folder: str) -> DataFrame:
    return G.duplicate_facility_records(read_raw(spark, "estabelecimentos", folder))


def orphan_detail_rows(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return G.orphan_detail_rows(raw.facilities, {
        "rl_estab_complementar": raw.beds,
        "estabelecimentos_servicos": raw.services,
        "estabelecimentos_habilitacoes": raw.accreditations,
    })


# Reports ----------------------------------------------------------------------------

def region_profile(spark: SparkSession, folder: str) -> DataFrame:
    return RP.region_profile(D.dim_locality(read_raw(spark, "localidades", folder)))


def _star(spark: SparkSession, folder: str):
    m = _month(spark, folder)
    return m["fact_estabelecimentos_capacidades"], m["dim_localidades"], m["dim_tipos_prestadores"]


def region_provider_counts(spark: SparkSession, folder: str) -> DataFrame:
    return RP.region_provider_counts(*_star(spark, folder))


def facility_counts_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Entry point: capacity rows per region and provider type, from raw tables only."""
    return RP.region_provider_counts(*_star(spark, folder))


def region_provider_profile(spark: SparkSession, folder: str) -> DataFrame:
    return RP.region_provider_profile(*_star(spark, folder))


def region_profile_with_counts(spark: SparkSession, folder: str) -> DataFrame:
    return RP.region_profile_with_counts(*_star(spark, folder))


def provider_type_share_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return RP.provider_type_share_by_region(*_star(spark, folder))


def region_bed_supply(spark: SparkSession, folder: str) -> DataFrame:
    m = _month(spark, folder)
    return RP.region_bed_supply(m["fact_estabelecimentos_capacidades"], m["dim_localidades"])


def neighbourhood_facility_density(spark: SparkSession, folder: str) -> DataFrame:
    m = _month(spark, folder)
    return RP.neighbourhood_facility_density(m["fact_estabelecimentos_capacidades"], m["dim_localidades"])


def region_service_coverage(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    m = FX.build_month(spark, raw, DEFAULT_PERIOD)
    links = FX.service_links(m.cleaned, raw.services, m["fact_estabelecimentos_capacidades"], m.tables)
    return RP.region_service_coverage(links, m["fact_estabelecimentos_capacidades"], m["dim_localidades"],
                                      m["dim_estabelecimentos"], m["dim_servicos"])


def region_accreditation_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    m = FX.build_month(spark, raw, DEFAULT_PERIOD)
    links = FX.accreditation_links(m.cleaned, raw.accreditations, m["fact_estabelecimentos_capacidades"], m.tables)
    return RP.region_accreditation_counts(links, m["fact_estabelecimentos_capacidades"], m["dim_localidades"],
                                          m["dim_estabelecimentos"], m["dim_habilitacoes"])


def municipality_coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.plans.warehouse import municipality_coverage_summary as summary

    raw = _raw(spark, folder)
    return summary(FX.build_month(spark, raw, DEFAULT_PERIOD), raw)


# Region maps --------------------------------------------------------------------------

def _maps(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.operators.topology import parse_documents

    return parse_documents(read_raw(spark, "topologias", folder))


def topology_regions(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.operators.topology import regions

    return regions(_maps(spark, folder))


def topology_vertices(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.operators.topology import vertices

    return vertices(_maps(spark, folder))


def topology_rings(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.operators.topology import rings

    return rings(_maps(spark, folder))


def topology_ring_metrics(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.operators.topology import ring_metrics, rings

    return ring_metrics(rings(_maps(spark, folder)))


def topology_region_bounds(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.operators.topology import region_bounds, rings

    return region_bounds(rings(_maps(spark, folder)))


def topology_unmatched_regions(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.operators.topology import regions, unmatched_regions

    return unmatched_regions(regions(_maps(spark, folder)), read_raw(spark, "localidades", folder))


def region_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.operators.topology import adjacency

    return adjacency(_maps(spark, folder))


def region_map_table(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.operators.topology import map_table, regions

    profile = RP.region_profile(D.dim_locality(read_raw(spark, "localidades", folder)))
    return map_table(regions(_maps(spark, folder)), profile)


# Jobs that write ------------------------------------------------------------------------

def _root(spark: SparkSession, job: str, folder: str, fresh: bool = False) -> str:
    from sanitas.sources.store import output_root

    return output_root(spark, job, folder, fresh=fresh)


def _stored(spark: SparkSession, job: str, folder: str, table: str, df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table of ``job`` and return the stored rows."""
    from sanitas.sources.store import write_table

    path = f"{_root(spark, job, folder)}/{table}"
    write_table(df, path, partition_by=by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def registry_cleanse_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse the registry and store it as a table; returns the stored rows."""
    from sanitas.sources.store import write_table

    raw = _raw(spark, folder)
    path = _root(spark, "registry_cleanse", folder) + "/registry_cleaned"
    write_table(G.registry_cleanse(raw.facilities, raw.localities, raw.rules), path)
    return spark.read.schema(raw.facilities.schema).parquet(path)


def create_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.plans.load import create_warehouse as create

    return create(spark, "bi", _root(spark, "create_warehouse", folder))


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.plans.load import warehouse_build as build

    return build(spark, _raw(spark, folder), DEFAULT_PERIOD, _root(spark, "warehouse_build", folder), database="bi")


BEDS_BY_REGION_AND_TYPE = """
SELECT l.municipio_cod_correios, l.regiao_nome, l.regiao_descricao, upper(k.nome) AS tipo_estabelecimento,
       count(*) AS n_facilities, sum(f.leitos) AS leitos, sum(f.leitos_sus) AS leitos_sus
FROM bi.fact_estabelecimentos_capacidades f
JOIN bi.dim_tempos t ON t.id = f.id_tempo
JOIN bi.dim_localidades l ON l.id = f.id_localidade
JOIN bi.dim_tipos_estabelecimentos k ON k.id = f.id_tipo_estabelecimento
WHERE t.ano = :year AND t.mes = :month
GROUP BY ALL
"""


def warehouse_sql_report(spark: SparkSession, folder: str, text: str = BEDS_BY_REGION_AND_TYPE) -> DataFrame:
    """Answer an SQL text from the stored warehouse, whose tables it names as
    ``bi.NAME``; ``:year`` and ``:month`` stand for the default period."""
    warehouse_build(spark, folder)
    return spark.sql(text, args={"year": int(DEFAULT_PERIOD[:4]), "month": int(DEFAULT_PERIOD[5:])})


def warehouse_late_refresh(spark: SparkSession, folder: str, cutoff: str = "2024-06-01T00:00:00Z") -> DataFrame:
    """Load every month from the bed lines written before ``cutoff``, then bring
    the months up to date that the later lines touch."""
    from sanitas.plans.late_refresh import monthly_capacity, refresh_capacity

    raw = _raw(spark, folder)
    cleaned = _cleaned(raw)
    members = _stored(spark, "warehouse_late_refresh", folder, "members", FX.capacity_members(cleaned, {
        "dim_localidades": D.dim_locality(raw.localities),
        "dim_estabelecimentos": D.dim_facility(cleaned),
    }))
    store = monthly_capacity(spark, _root(spark, "warehouse_late_refresh", folder) + "/capacity")
    early = raw.beds.where(F.col("dt_atualizacao") < F.lit(cutoff).cast("timestamp"))
    late = raw.beds.where(F.col("dt_atualizacao") >= F.lit(cutoff).cast("timestamp"))
    refresh_capacity(store, members, early, early)
    return refresh_capacity(store, members, raw.beds, late)


def region_capacity_history(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.plans.capacity_history import region_capacity_history as history

    return _stored(spark, "region_capacity_history", folder, "history", history(_raw(spark, folder)), ["competencia"])


def facility_directory(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.plans.directory import facility_directory as directory

    return _stored(spark, "facility_directory", folder, "directory", directory(_raw(spark, folder), DEFAULT_PERIOD))


def facility_region_by_location(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.plans.access import facility_region_by_location as place

    placements = read_raw(spark, "topologias_georreferencia", folder)
    return place(read_raw(spark, "estabelecimentos", folder), _maps(spark, folder), placements)


def facility_accessibility_distance(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.plans.access import facility_accessibility_distance as distance

    return distance(*[read_raw(spark, t, folder) for t in ("estabelecimentos", "localidades", "bairros_coordenadas")])


def neighbourhood_bed_access(spark: SparkSession, folder: str, km: float = 10.0) -> DataFrame:
    from sanitas.plans.reach import neighbourhood_bed_access as access

    tables = ("estabelecimentos", "rl_estab_complementar", "localidades", "bairros_coordenadas")
    return access(*[read_raw(spark, t, folder) for t in tables], DEFAULT_PERIOD, km)


def new_facility_sites(spark: SparkSession, folder: str, kind: str = "PRONTO ATENDIMENTO", km: float = 3.0) -> DataFrame:
    from sanitas.plans.reach import new_facility_sites as sites

    return sites(*[read_raw(spark, t, folder) for t in ("estabelecimentos", "localidades", "bairros_coordenadas")], kind, km)


def region_access_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Store the placed facilities and distances, then the indicators made of them."""
    from sanitas.plans.access import region_access_indicators as indicators

    job = "region_access_indicators"
    placed = _stored(spark, job, folder, "placed", facility_region_by_location(spark, folder))
    distances = _stored(spark, job, folder, "distances", facility_accessibility_distance(spark, folder))
    facilities, localities, placements = [
        read_raw(spark, t, folder) for t in ("estabelecimentos", "localidades", "topologias_georreferencia")
    ]
    result = indicators(facilities, localities, _maps(spark, folder), placements, placed, distances)
    return _stored(spark, job, folder, "indicators", result)


def warehouse_month_append(spark: SparkSession, folder: str) -> DataFrame:
    """Build the month before the default period into a new warehouse, then
    append the default period to it."""
    from sanitas.plans.load import warehouse_build as build, warehouse_month_append as append

    raw = _raw(spark, folder)
    root = _root(spark, "warehouse_month_append", folder, fresh=True)
    year, month = int(DEFAULT_PERIOD[:4]), int(DEFAULT_PERIOD[5:])
    earlier = f"{year - 1}/12" if month == 1 else f"{year}/{month - 1:02d}"
    build(spark, raw, earlier, root)
    return append(spark, raw, DEFAULT_PERIOD, root)


def warehouse_monthly_cycle(spark: SparkSession, folder: str, months: tuple[str, ...] = ("2024/01", "2024/02", "2024/03")) -> DataFrame:
    """Run a new warehouse through ``months``, late bed lines included."""
    from sanitas.plans.cycle import monthly_cycle

    root = _root(spark, "warehouse_monthly_cycle", folder, fresh=True)
    return monthly_cycle(spark, _raw(spark, folder), months, root, "bi")


def warehouse_rules_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the default period, adopt one suggested rule for each unmatched
    spelling, and show which regions gain by it."""
    from sanitas.plans.cycle import refresh_rules
    from sanitas.plans.load import warehouse_build as build

    raw, root = _raw(spark, folder), _root(spark, "warehouse_rules_refresh", folder, fresh=True)
    build(spark, raw, DEFAULT_PERIOD, root)
    suggested = G.suggest_alias_rules(_cleaned(raw), raw.localities)
    adopted = suggested.groupBy("municipio_cod_correios", "from_value").agg(F.min("to_value").alias("to_value"))
    return refresh_rules(spark, raw, adopted, DEFAULT_PERIOD, root)


def warehouse_bed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.plans.cycle import bed_reconciliation

    raw = _raw(spark, folder)
    return bed_reconciliation(raw.localities, raw.beds, _month(spark, folder).tables, DEFAULT_PERIOD)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse for the default period, then publish the four
    dashboard tables from the stored warehouse and the map documents."""
    from sanitas.operators.topology import parse_documents, regions
    from sanitas.plans.load import dashboard_refresh as refresh, read_month, warehouse_build as build

    raw = _raw(spark, folder)
    root = _root(spark, "dashboard_refresh", folder)
    build(spark, raw, DEFAULT_PERIOD, root + "/warehouse")
    month = read_month(spark, root + "/warehouse", DEFAULT_PERIOD)
    maps = regions(parse_documents(read_raw(spark, "topologias", folder)))
    return refresh(spark, month, maps, root + "/dashboard")


def region_map_build(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.plans.maps import region_map_build as build

    return build(spark, read_raw(spark, "topologias", folder), _root(spark, "region_map_build", folder))


def raw_ingest_validation(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.plans.ingest import raw_ingest_validation as validate

    tables = {name: read_raw(spark, name, folder) for name in (
        "estabelecimentos", "rl_estab_complementar", "estabelecimentos_servicos", "estabelecimentos_habilitacoes")}
    return validate(tables, *[f"{_root(spark, 'raw_ingest_validation', folder)}/{part}" for part in ("quarantine", "accepted")])


def latest_facility_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the registry into the stored snapshot table and return it."""
    from sanitas.plans.history import merge_snapshot
    from sanitas.sources.store import VersionedTables

    registry = read_raw(spark, "estabelecimentos", folder)
    store = VersionedTables(spark, _root(spark, "latest_facility_snapshot", folder))
    current = store.read("snapshot")
    snapshot = current if current is not None else spark.createDataFrame([], registry.schema)
    store.publish({"snapshot": merge_snapshot(snapshot, registry)})
    return store.read("snapshot")


def facility_version_history(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.plans.history import version_history
    from sanitas.sources.store import write_table

    path = _root(spark, "facility_version_history", folder) + "/history"
    write_table(version_history(read_raw(spark, "estabelecimentos", folder)), path)
    return spark.read.parquet(path)


def _stream_dirs(spark: SparkSession, job: str, folder: str) -> tuple[str, str]:
    """Result tables and checkpoint of a stream over ``folder``, the same on
    every call, so that a later run goes on where the last one stopped."""
    root = _root(spark, job, folder)
    return f"{root}/tables", f"{root}/checkpoint"


def stream_latest_bed_counts(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.streaming.feeds import latest_bed_counts

    root, ckpt = _stream_dirs(spark, "stream_latest_bed_counts", folder)
    return latest_bed_counts(spark, folder, root, ckpt)


def stream_monthly_bed_totals(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.streaming.feeds import monthly_bed_totals

    root, ckpt = _stream_dirs(spark, "stream_monthly_bed_totals", folder)
    return monthly_bed_totals(spark, folder, root, ckpt)


def stream_registry_latest(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.streaming.feeds import registry_latest

    root, ckpt = _stream_dirs(spark, "stream_registry_latest", folder)
    return registry_latest(spark, folder, root, ckpt)


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    from sanitas.streaming.feeds import late_arrivals

    root, ckpt = _stream_dirs(spark, "stream_late_arrivals", folder)
    return late_arrivals(spark, folder, root, ckpt, DEFAULT_GRACE_DAYS)


def region_public_service_share(spark: SparkSession, folder: str) -> DataFrame:
    m = _month(spark, folder)
    return RP.region_public_service_share(m["fact_estabelecimentos_capacidades"], m["dim_localidades"])
