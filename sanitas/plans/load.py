"""Writing the warehouse: create, build one month, append a month, count late
bed lines, refresh the dashboard tables.

A load writes new files only, checks them, and then switches all tables over at
once (see :mod:`sanitas.sources.locations`): first dimensions are made, then the
capacity fact, then the bridge facts.  Keys are stable, so a rerun or a restart
after a stop gives the same rows with the same ids.  Facts lie in a folder for each
month, which is replaced without touching the others.

Besides the ten tables a load keeps ``dim_localidades_meses``, the neighbourhood rows
valid in each month, the registry records behind each month's capacity rows, and
the correction rules that a build applied.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanitas.operators import integrity as I
from sanitas.operators.rules import cleanse
from sanitas.operators.scope import MUNICIPALITY, with_municipality
from sanitas.plans import dimensions as D
from sanitas.plans import facts as FX
from sanitas.plans import registry as G
from sanitas.plans import reports as RP
from sanitas.sources.locations import Places, name_months, name_table, new_folder, publish, published
from sanitas.sources.store import VersionedTables, read_parquet_or_none, write_table

PERIOD_COLUMN = "periodo"
CAPACITY = "fact_estabelecimentos_capacidades"
LOCALITY_MONTHS = "dim_localidades_meses"
MEMBERS = "capacity_members"
COUNTED_UNTIL = "beds_counted_until"
RULES = "regras_bairro"

_S, _B, _I = T.StringType(), T.BooleanType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_estabelecimentos": _schema(
        ("id", _S, False), ("codigo_unidade", _S, True), ("cnes", _S, True), ("razao_social", _S, True),
        ("nome_fantasia", _S, True), ("logradouro", _S, True), ("endereco", _S, True), ("complemento", _S, True),
        ("cep", _S, True), ("latitude", T.DecimalType(18, 12), True), ("longitude", T.DecimalType(18, 12), True)),
    "dim_habilitacoes": _schema(("id", _S, False), ("codigo", _S, False), ("descricao", _S, False),
                                ("apelido", _S, True), ("ativo", _B, False)),
    "dim_localidades": _schema(
        ("id", _S, False), ("municipio_cod_correios", _I, False), ("municipio_nome", _S, False),
        ("regiao_nome", _S, False), ("regiao_descricao", _S, False), ("bairro_cod_correios", _I, False),
        ("bairro_nome", _S, False), ("bairro_area_ha", T.DecimalType(12, 2), True), ("bairro_popalacao", _I, True),
        ("bairro_renda_media", T.DecimalType(12, 2), True)),
    "dim_servicos": _schema(("id", _S, False), ("codigo", _S, False), ("descricao", _S, False), ("ativo", _B, False)),
    "dim_tempos": _schema(("id", _S, False), ("ano", _I, False), ("mes", _I, False)),
    "dim_tipos_estabelecimentos": _schema(("id", _S, False), ("nome", _S, False)),
    "dim_tipos_prestadores": _schema(("id", _S, False), ("nome", _S, False)),
    "fact_estabelecimentos_capacidades": _schema(
        ("id", _S, False), ("id_tempo", _S, False), ("id_localidade", _S, False), ("id_estabelecimento", _S, False),
        ("id_tipo_estabelecimento", _S, False), ("id_tipo_prestador", _S, False), ("leitos", _I, True),
        ("leitos_sus", _I, True), ("atende_sus", _B, True), (PERIOD_COLUMN, _S, True)),
    "fact_estabelecimentos_servicos": _schema(
        ("id", _S, False), ("id_estabelecimento_capacidade", _S, False), ("id_servico", _S, True),
        ("ds_servico_especializado", _S, True), ("ambulatorial_sus", _B, True), ("ambulatorial", _B, True),
        ("hospitalar_sus", _B, True), ("hospitalar", _B, True), (PERIOD_COLUMN, _S, True)),
    "fact_estabelecimentos_habilitacoes": _schema(
        ("id", _S, False), ("id_estabelecimento_capacidade", _S, False), ("id_habilitacao", _S, True),
        (PERIOD_COLUMN, _S, True)),
}
_LOCALITY_MONTHS_SCHEMA = _schema(("id_localidade", _S, False), ("id_tempo", _S, False))


def period_partition(period: str) -> str:
    return period.replace("/", "")


def _month_column(name: str) -> str:
    """The column by which the table ``name`` is divided into months."""
    return PERIOD_COLUMN if name in FX.FACT_TABLES and name != CAPACITY else "id_tempo"


def create_warehouse(spark: SparkSession, database: str, root: str) -> DataFrame:
    """Create the namespace and its ten typed, empty tables where absent;
    existing tables and their rows are left as they are."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")
    for name, schema in WAREHOUSE_SCHEMAS.items():
        cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}" for f in schema.fields
        )
        part = f" PARTITIONED BY ({_month_column(name)})" if name in FX.FACT_TABLES else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({cols}) USING parquet{part} LOCATION '{root}/{name}'"
        )
    listed = [(t.name, t.tableType) for t in spark.catalog.listTables(database) if t.name in WAREHOUSE_SCHEMAS]
    return spark.createDataFrame(listed, "table_name string, table_type string")


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_warehouse(spark: SparkSession, database: str, root: str) -> None:
    """Let SQL address the tables published at ``root`` as ``database.NAME``.

    Names that point elsewhere are taken over; no files are touched.  The capacity
    fact is divided by ``id_tempo``, so that a report that picks its months in
    ``dim_tempos`` reads these months only.  Tables that the catalog itself owns are
    never replaced."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = {*WAREHOUSE_SCHEMAS, LOCALITY_MONTHS}
    owned = [t.name for t in spark.catalog.listTables(database) if t.name in names and t.tableType != "EXTERNAL"]
    if owned:
        raise ValueError(f"{database} holds tables of its own under these names: {', '.join(sorted(owned))}")
    places = published(spark, root)
    months = spark.createDataFrame([(month,) for month in loaded_months(places)], "month string")
    ids = {row.month: row.id for row in months.select("month", D.period_key(F.col("month")).alias("id")).collect()}
    for name, schema in {**WAREHOUSE_SCHEMAS, LOCALITY_MONTHS: _LOCALITY_MONTHS_SCHEMA}.items():
        table = f"`{database}`.`{name}`"
        if name in FX.DIMENSION_TABLES:
            name_table(spark, table, _columns(schema), places[name, ""])
            continue
        by = _month_column(name)
        value = period_partition if by == PERIOD_COLUMN else ids.get
        held = {value(month): places[name, month] for month in ids}
        name_months(spark, table, _columns(schema), by, held, f"{root}/{name}")


def _with_period(name: str, df: DataFrame, period: str) -> DataFrame:
    return df.withColumn(PERIOD_COLUMN, F.lit(period_partition(period))) if name in FX.FACT_TABLES else df


def loaded_months(places: Places) -> list[str]:
    return sorted(month for name, month in places if name == CAPACITY)


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The ten published tables with all loaded months."""
    places = published(spark, root)
    return {
        name: spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(*[place for (table, _), place in places.items() if table == name])
        for name in FX.TABLES
    }


def read_month(spark: SparkSession, root: str, period: str) -> dict[str, DataFrame]:
    """The warehouse as it stood in ``period``: that month's facts, and the
    neighbourhoods with the regions and figures valid then."""
    places = published(spark, root)
    out = {}
    for name in FX.TABLES:
        place = places[name, period if name in FX.FACT_TABLES else ""]
        out[name] = spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(place).drop(PERIOD_COLUMN)
    valid = spark.read.schema(_LOCALITY_MONTHS_SCHEMA).parquet(places[LOCALITY_MONTHS, period])
    valid = valid.select(F.col("id_localidade").alias("_valid_id"))
    out["dim_localidades"] = out["dim_localidades"].join(valid, F.col("id") == F.col("_valid_id"), "left_semi")
    return out


def cleaned_registry(spark: SparkSession, raw, root: str) -> DataFrame:
    """Cleanse once, store the cleaned registry as a table and read it back,
    so every dimension and fact starts from stored rows (and lineage is cut)."""
    path = f"{root}/registry_cleaned"
    write_table(cleanse(raw.facilities, raw.localities, raw.rules).drop(MUNICIPALITY), path)
    stored = spark.read.schema(raw.facilities.schema).parquet(path)
    return with_municipality(stored, raw.localities)


def stage_month(spark: SparkSession, raw, period: str, cleaned: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the ten tables of ``period`` under ``root``, each made from the
    stored ones before it: dimensions, then capacity, then the bridges.  The registry
    records behind the capacity rows are kept beside them."""
    staged: dict[str, DataFrame] = {}

    def stage(name: str, df: DataFrame) -> None:
        write_table(_with_period(name, df, period), f"{root}/{name}")
        staged[name] = spark.read.schema(df.schema).parquet(f"{root}/{name}")

    for name, df in FX.month_dimensions(spark, raw, period, cleaned).items():
        stage(name, df)
    capacity, services, accreditations = FX.FACT_TABLES
    stage(MEMBERS, FX.capacity_members(cleaned, staged))
    stage(capacity, FX.capacity_of_members(staged.pop(MEMBERS), raw.beds, period))
    stage(services, FX.fact_services(cleaned, raw.services, staged[capacity], staged))
    stage(accreditations, FX.fact_accreditations(cleaned, raw.accreditations, staged[capacity], staged))
    return staged


def _counts(tables: dict[str, DataFrame]) -> list[tuple[str, int]]:
    return [(name, tables[name].count()) for name in FX.TABLES]


def _write_locality_months(localities: DataFrame, period: str, folder: str) -> str:
    place = f"{folder}/{LOCALITY_MONTHS}"
    write_table(localities.select(F.col("id").alias("id_localidade"), D.period_key(F.lit(period)).alias("id_tempo")), place)
    return place


def _arrived(raw, until: str | None):
    """``raw`` with the bed lines written before ``until``, or all of them."""
    return raw if until is None else replace(raw, beds=raw.beds.where(F.col("dt_atualizacao") < F.lit(until).cast("timestamp")))


def warehouse_build(
    spark: SparkSession, raw, period: str, root: str, database: str | None = None, until: str | None = None
) -> DataFrame:
    """Build, check and write the ten tables of ``period`` under ``root``; with
    ``database``, SQL can then select from them by name.  With ``until``, only bed
    lines written before that instant count, and :func:`count_late_beds` can add others.

    Raises :class:`sanitas.operators.integrity.IntegrityError` and leaves the published
    tables as they are when a key or required-column check fails."""
    others = [month for month in loaded_months(published(spark, root)) if month != period]
    if others:
        raise ValueError(f"the warehouse at {root} holds other months; add {period} with warehouse_month_append")
    folder = new_folder(root)
    cleaned = cleaned_registry(spark, raw, folder)
    staged = stage_month(spark, _arrived(raw, until), period, cleaned, folder)
    violations = I.blocking_violations(staged)
    if any(violations.values()):
        raise I.IntegrityError(f"warehouse for {period} not written: {violations}")
    write_table(G.facility_rejects(cleaned, raw.localities), f"{folder}/facility_rejects")
    places = {(name, ""): f"{folder}/{name}" for name in [*FX.DIMENSION_TABLES, "facility_rejects"]}
    places |= {(name, period): f"{folder}/{name}" for name in [*FX.FACT_TABLES, MEMBERS]}
    places[LOCALITY_MONTHS, period] = _write_locality_months(staged["dim_localidades"], period, folder)
    places[COUNTED_UNTIL, period] = until or ""
    places[RULES, ""] = f"{folder}/{RULES}"
    write_table(raw.rules, places[RULES, ""])
    publish(spark, root, places)
    if database:
        register_warehouse(spark, database, root)
    return spark.createDataFrame(_counts(staged), "table_name string, n_rows bigint")


def _compare_columns(name: str) -> list:
    """Columns a month's dimension rows are compared on when merged into an
    existing warehouse, as each dimension's query compares them."""
    def exact(table):
        return [F.col(c) for c in WAREHOUSE_SCHEMAS[table].fieldNames()[1:]]

    return {
        "dim_estabelecimentos": lambda: exact("dim_estabelecimentos"),
        "dim_habilitacoes": lambda: [F.lower("codigo"), F.lower("descricao"), F.col("apelido"), F.col("ativo")],
        "dim_localidades": lambda: exact("dim_localidades"),
        "dim_servicos": lambda: [F.lower("codigo"), F.lower("descricao"), F.col("ativo")],
        "dim_tempos": lambda: [F.col("ano"), F.col("mes")],
        "dim_tipos_estabelecimentos": lambda: [F.lower("nome")],
        "dim_tipos_prestadores": lambda: [F.lower("nome")],
    }[name]()


_FOREIGN = {
    "fact_estabelecimentos_capacidades": {
        "id_tempo": "dim_tempos", "id_localidade": "dim_localidades", "id_estabelecimento": "dim_estabelecimentos",
        "id_tipo_estabelecimento": "dim_tipos_estabelecimentos", "id_tipo_prestador": "dim_tipos_prestadores",
    },
    "fact_estabelecimentos_servicos": {"id_servico": "dim_servicos"},
    "fact_estabelecimentos_habilitacoes": {"id_habilitacao": "dim_habilitacoes"},
}


def _compare_key(name: str):
    return F.md5(F.to_json(F.array(*[c.cast("string") for c in _compare_columns(name)])))


def warehouse_month_append(
    spark: SparkSession, raw, period: str, root: str, database: str | None = None, until: str | None = None
) -> DataFrame:
    """Merge ``period`` into the warehouse at ``root``: dimension rows are
    added only when no existing row has their id or equals them, facts of ``period`` are
    replaced (other months untouched) and point at existing dimension ids.
    ``database`` and ``until`` work as in :func:`warehouse_build`; with ``until``, months
    loaded before are brought up to that instant too."""
    existing, places = read_warehouse(spark, root), published(spark, root)
    before = dict(_counts(existing))
    folder = new_folder(root)
    cleaned = cleaned_registry(spark, raw, f"{folder}/month")
    model = stage_month(spark, _arrived(raw, until), period, cleaned, f"{folder}/month")
    id_maps: dict[str, DataFrame] = {}
    staged: dict[str, DataFrame] = {}

    def stage(name: str, df: DataFrame) -> None:
        write_table(df, f"{folder}/{name}")
        staged[name] = spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        places[name, period if name in FX.FACT_TABLES else ""] = f"{folder}/{name}"

    for name in FX.DIMENSION_TABLES:
        old = existing[name].groupBy(_compare_key(name).alias("_k")).agg(F.min("id").alias("_old_id"))
        held = existing[name].select(F.col("id").alias("_held_id")).distinct()
        new = (
            model[name]
            .withColumn("_k", _compare_key(name))
            .join(old, "_k", "left")
            .join(held, F.col("id") == F.col("_held_id"), "left")
            .withColumn("_known_id", F.coalesce("_held_id", "_old_id"))
        )
        id_maps[name] = new.select(F.col("id").alias("_new_id"), F.coalesce("_known_id", "id").alias("_final_id"))
        stage(name, existing[name].unionByName(new.where(F.col("_known_id").isNull()).select(*model[name].columns)))
    for name in FX.FACT_TABLES:
        df = model[name]
        for col, dim in _FOREIGN[name].items():
            m = id_maps[dim].withColumnRenamed("_new_id", col)
            df = df.join(m, col, "left").withColumn(col, F.coalesce("_final_id", col)).drop("_final_id")
        stage(name, _with_period(name, df.select(*model[name].columns), period))
    violations = I.blocking_violations({name: df.drop(PERIOD_COLUMN) for name, df in staged.items()})
    if any(violations.values()):
        raise I.IntegrityError(f"month {period} not appended: {violations}")
    valid = id_maps["dim_localidades"].select(F.col("_final_id").alias("id")).distinct()
    places[LOCALITY_MONTHS, period] = _write_locality_months(valid, period, folder)
    places[MEMBERS, period] = f"{folder}/month/{MEMBERS}"
    places[COUNTED_UNTIL, period] = until or ""
    if until:
        places, _ = _with_late_beds(spark, raw.beds, places, folder, until)
    publish(spark, root, places)
    if database:
        register_warehouse(spark, database, root)
    rows = [(name, n, n - before[name]) for name, n in _counts(read_warehouse(spark, root))]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_added bigint")


def _with_late_beds(spark: SparkSession, beds: DataFrame, places: Places, folder: str, until: str) -> tuple[Places, list[str]]:
    """The places of the capacity fact once the bed lines up to ``until`` are added, and the months they touch."""
    since = {month: places[COUNTED_UNTIL, month] for month in loaded_months(places) if places[COUNTED_UNTIL, month]}
    instant, new = F.col("dt_atualizacao"), F.lit(False)
    for month, counted in since.items():
        new = new | ((F.col("competencia") == month) & (instant >= F.lit(counted).cast("timestamp")))
    lines = beds.where(new & (instant < F.lit(until).cast("timestamp")))
    write_table(
        lines.groupBy("competencia", "co_unidade").agg(F.sum("qt_exist").alias("leitos"), F.sum("qt_sus").alias("leitos_sus")),
        f"{folder}/late_beds")
    late = spark.read.parquet(f"{folder}/late_beds")
    touched, places = sorted(row.competencia for row in late.select("competencia").distinct().collect()), dict(places)
    for month in touched:
        members = spark.read.parquet(places[MEMBERS, month])
        more = members.join(late.where(F.col("competencia") == month), "co_unidade").groupBy(FX.capacity_key(F.lit(month)).alias("id")).agg(
            *[F.sum(F.col("_n") * F.col(c)).alias(f"_{c}") for c in ("leitos", "leitos_sus")])
        fact = spark.read.schema(WAREHOUSE_SCHEMAS[CAPACITY]).parquet(places[CAPACITY, month])
        sums = {c: F.when(F.col(f"_{c}").isNull(), F.col(c)).otherwise((F.coalesce(c, F.lit(0)) + F.col(f"_{c}")).cast("int"))
                for c in ("leitos", "leitos_sus")}
        places[CAPACITY, month] = f"{folder}/late/{period_partition(month)}"
        write_table(fact.join(more, "id", "left").withColumns(sums).select(*fact.columns), places[CAPACITY, month])
    return places | {(COUNTED_UNTIL, month): max(until, counted) for month, counted in since.items()}, touched


def count_late_beds(spark: SparkSession, beds: DataFrame, root: str, until: str, database: str | None = None) -> list[str]:
    """Add the bed lines that arrived since each loaded month was counted, up to
    ``until``, to the published capacity fact, and return the months they touch.

    Only the new lines are read: beds are sums, so their own sums are added to the
    stored ones.  The instant up to which a month is counted changes over together with
    its rows, so no line counts twice, whatever is repeated or stopped.  Ids stay.
    Months built without an instant hold all lines and are passed over."""
    places, touched = _with_late_beds(spark, beds, published(spark, root), new_folder(root), until)
    publish(spark, root, places)
    if database:
        register_warehouse(spark, database, root)
    return touched


DASHBOARD_TABLES = ["region_profile", "region_provider_profile", "region_provider_counts", "region_map_table"]


def dashboard_tables(month: dict[str, DataFrame], map_regions: DataFrame) -> dict[str, DataFrame]:
    from sanitas.operators.topology import map_table

    cap, loc, prov = month["fact_estabelecimentos_capacidades"], month["dim_localidades"], month["dim_tipos_prestadores"]
    profile = RP.region_profile(loc)
    return {
        "region_profile": profile,
        "region_provider_profile": RP.region_provider_profile(cap, loc, prov),
        "region_provider_counts": RP.region_provider_counts(cap, loc, prov),
        "region_map_table": map_table(map_regions, profile),
    }


def dashboard_refresh(spark: SparkSession, month: dict[str, DataFrame], map_regions: DataFrame, root: str) -> DataFrame:
    """Write the four dashboard tables as one new version; readers of
    :class:`VersionedTables` at ``root`` switch to it only once all are written."""
    store = VersionedTables(spark, root)
    version = store.publish(dashboard_tables(month, map_regions))
    rows = [(name, spark.read.parquet(store.version_path(version, name)).count()) for name in DASHBOARD_TABLES]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def read_dashboard(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    store = VersionedTables(spark, root)
    version = store.latest_version()
    if version is None:
        return None
    return {name: spark.read.parquet(store.version_path(version, name)) for name in DASHBOARD_TABLES}
