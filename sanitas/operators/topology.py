"""Region map documents (TopoJSON) as tables.

A document is parsed once with a declared nested schema by ``from_json``;
everything after that is exploding arrays and relational work, so the
points of a document spread over many tasks instead of staying in one row:

* arcs are exploded to positions and decoded with a running sum of deltas per
  arc (a window partitioned by file and arc), then scaled and translated;
* rings are exploded to arc references; each reference gets the offset of its
  first point from a running sum of arc lengths over the (short) reference
  list, so ring points are placed by arithmetic, with no window over points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

NAME_PROPERTY = "Nome da Região"
DESCRIPTION_PROPERTY = "Descrição da Região"
OBJECT_NAME = "regioes"

GEOMETRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("arcs", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
])

TOPOLOGY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("objects", T.MapType(T.StringType(), T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("geometries", T.ArrayType(GEOMETRY)),
    ]))),
    T.StructField("arcs", T.ArrayType(T.ArrayType(T.ArrayType(T.LongType())))),
    T.StructField("transform", T.StructType([
        T.StructField("scale", T.ArrayType(T.DoubleType())),
        T.StructField("translate", T.ArrayType(T.DoubleType())),
    ])),
])


def parse_documents(documents: DataFrame, content_col: str = "conteudo") -> DataFrame:
    """Add ``_doc`` (the parsed topology) and ``readable``: the text parses and
    its region object lists geometries that all carry arcs and properties."""
    parsed = documents.withColumn("_doc", F.from_json(F.col(content_col), TOPOLOGY, {"mode": "PERMISSIVE"}))
    geoms = F.col("_doc.objects").getItem(OBJECT_NAME).getField("geometries")
    ok = geoms.isNotNull() & F.forall(geoms, lambda g: g.isNotNull() & g["arcs"].isNotNull() & g["properties"].isNotNull())
    return parsed.withColumn("readable", F.coalesce(ok, F.lit(False)))


def _geometries(parsed: DataFrame) -> DataFrame:
    geoms = F.col("_doc.objects").getItem(OBJECT_NAME).getField("geometries")
    return parsed.where("readable").select(
        "arquivo", "municipio_cod_correios", F.posexplode(geoms).alias("geometry_index", "_g")
    )


def regions(parsed: DataFrame) -> DataFrame:
    """One row per geometry: names from its properties and its ring count."""
    return _geometries(parsed).select(
        "arquivo",
        F.col("municipio_cod_correios").cast("bigint"),
        F.col("geometry_index").cast("int"),
        F.col("_g.properties").getItem(NAME_PROPERTY).alias("regiao_nome"),
        F.col("_g.properties").getItem(DESCRIPTION_PROPERTY).alias("regiao_descricao"),
        F.size("_g.arcs").cast("int").alias("n_rings"),
    )


def _arcs(parsed: DataFrame) -> DataFrame:
    return parsed.where("readable").select(
        "arquivo",
        F.col("_doc.transform").alias("_t"),
        F.posexplode("_doc.arcs").alias("arc_index", "_arc"),
    )


def arc_lengths(parsed: DataFrame) -> DataFrame:
    return _arcs(parsed).select("arquivo", F.col("arc_index").cast("int"), F.size("_arc").alias("_len"))


def vertices(parsed: DataFrame) -> DataFrame:
    """Decoded arc positions: running sums of the integer pairs per arc, then
    ``x = qx * scale[0] + translate[0]`` and likewise for y."""
    pos = _arcs(parsed).select(
        "arquivo", F.col("arc_index").cast("int"), "_t", F.posexplode("_arc").alias("position", "_p")
    )
    w = Window.partitionBy("arquivo", "arc_index").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    qx = F.sum(F.col("_p")[0]).over(w)
    qy = F.sum(F.col("_p")[1]).over(w)
    scale_x = F.coalesce(F.col("_t.scale")[0], F.lit(1.0))
    scale_y = F.coalesce(F.col("_t.scale")[1], F.lit(1.0))
    shift_x = F.coalesce(F.col("_t.translate")[0], F.lit(0.0))
    shift_y = F.coalesce(F.col("_t.translate")[1], F.lit(0.0))
    return pos.select(
        "arquivo", "arc_index", F.col("position").cast("int"),
        (qx.cast("double") * scale_x + shift_x).alias("x"),
        (qy.cast("double") * scale_y + shift_y).alias("y"),
    )


def arc_references(parsed: DataFrame) -> DataFrame:
    """One row per arc reference of every ring, with the arc it names and
    its direction (reference ``~i``, stored as ``-i-1``, is arc ``i`` reversed)."""
    rings = _geometries(parsed).select(
        "arquivo", "geometry_index", F.posexplode("_g.arcs").alias("ring_index", "_ring")
    )
    refs = rings.select(
        "arquivo", "geometry_index", "ring_index", F.posexplode("_ring").alias("ref_index", "_ref")
    )
    return refs.select(
        "arquivo",
        F.col("geometry_index").cast("int"),
        F.col("ring_index").cast("int"),
        F.col("ref_index").cast("int"),
        F.when(F.col("_ref") >= 0, F.col("_ref")).otherwise(-F.col("_ref") - 1).cast("int").alias("arc_index"),
        (F.col("_ref") < 0).alias("reversed"),
    )


def rings(parsed: DataFrame) -> DataFrame:
    """Ring points in order.  Every arc after the first of a ring drops its
    first point, which repeats the previous arc's last one."""
    refs = arc_references(parsed).join(arc_lengths(parsed), ["arquivo", "arc_index"])
    kept = F.when(F.col("ref_index") > 0, F.col("_len") - 1).otherwise(F.col("_len"))
    ring_w = (
        Window.partitionBy("arquivo", "geometry_index", "ring_index")
        .orderBy("ref_index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = refs.withColumn("_offset", F.coalesce(F.sum(kept).over(ring_w), F.lit(0)))
    pts = placed.join(vertices(parsed), ["arquivo", "arc_index"])
    oriented = F.when(F.col("reversed"), F.col("_len") - 1 - F.col("position")).otherwise(F.col("position"))
    pts = pts.withColumn("_o", oriented).where((F.col("ref_index") == 0) | (F.col("_o") > 0))
    return pts.select(
        "arquivo", "geometry_index", "ring_index",
        (F.col("_offset") + F.col("_o") - F.when(F.col("ref_index") > 0, 1).otherwise(0)).cast("int").alias("vertex_index"),
        "x", "y",
    )


def ring_metrics(ring_points: DataFrame) -> DataFrame:
    """Point count, closure and signed (shoelace) area of every ring."""
    key = ["arquivo", "geometry_index", "ring_index"]
    w = Window.partitionBy(*key).orderBy("vertex_index")
    nx, ny = F.lead("x").over(w), F.lead("y").over(w)
    terms = ring_points.select(*key, "vertex_index", "x", "y", (F.col("x") * ny - nx * F.col("y")).alias("_cross"))
    return terms.groupBy(*key).agg(
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.min_by(F.struct("x", "y"), "vertex_index").alias("_first"),
        F.max_by(F.struct("x", "y"), "vertex_index").alias("_last"),
        (F.coalesce(F.sum("_cross"), F.lit(0.0)) / 2.0).alias("signed_area"),
    ).select(*key, "n_points", (F.col("_first") == F.col("_last")).alias("closed"), "signed_area")


def region_bounds(ring_points: DataFrame) -> DataFrame:
    return ring_points.groupBy("arquivo", "geometry_index").agg(
        F.min("x").alias("min_x"), F.min("y").alias("min_y"), F.max("x").alias("max_x"), F.max("y").alias("max_y")
    )


def adjacency(parsed: DataFrame) -> DataFrame:
    """Pairs of geometries of one document that reference a common arc."""
    used = arc_references(parsed).select("arquivo", "geometry_index", "arc_index").distinct()
    a = used.select("arquivo", "arc_index", F.col("geometry_index").alias("geometry_a"))
    b = used.select("arquivo", "arc_index", F.col("geometry_index").alias("geometry_b"))
    pairs = a.join(b, ["arquivo", "arc_index"]).where(F.col("geometry_a") < F.col("geometry_b"))
    shared = pairs.groupBy("arquivo", "geometry_a", "geometry_b").agg(F.count(F.lit(1)).cast("int").alias("n_shared_arcs"))
    names = regions(parsed).select("arquivo", "geometry_index", "regiao_nome")
    na = names.select("arquivo", F.col("geometry_index").alias("geometry_a"), F.col("regiao_nome").alias("regiao_a"))
    nb = names.select("arquivo", F.col("geometry_index").alias("geometry_b"), F.col("regiao_nome").alias("regiao_b"))
    return shared.join(na, ["arquivo", "geometry_a"], "left").join(nb, ["arquivo", "geometry_b"], "left").select(
        "arquivo", "geometry_a", "geometry_b", "regiao_a", "regiao_b", "n_shared_arcs"
    )


def unmatched_regions(region_rows: DataFrame, localities: DataFrame) -> DataFrame:
    """Region names on one side only: on the map but not in the locality list
    of the same municipality, or listed but on no readable map."""
    mapped = region_rows.where(F.col("regiao_nome").isNotNull()).select(
        F.col("municipio_cod_correios").cast("bigint").alias("municipio_cod_correios"), "regiao_nome"
    ).distinct().withColumn("_m", F.lit(True))
    listed = localities.select(
        F.col("municipio_cod_correios").cast("bigint").alias("municipio_cod_correios"), "regiao_nome"
    ).distinct().withColumn("_l", F.lit(True))
    both = mapped.join(listed, ["municipio_cod_correios", "regiao_nome"], "full_outer")
    return both.where(F.col("_m").isNull() | F.col("_l").isNull()).select(
        "municipio_cod_correios", "regiao_nome",
        F.when(F.col("_l").isNull(), F.lit("map_only")).otherwise(F.lit("list_only")).alias("side"),
    )


def map_table(region_rows: DataFrame, profile: DataFrame) -> DataFrame:
    """Regional indicators attached to map regions by municipality and exact
    region name; regions without a profile keep NULL measures."""
    prof = profile.select(
        F.col("municipio_cod_correios").cast("bigint").alias("_p_mun"), F.col("regiao_nome").alias("_p_name"),
        "area_ha", "populacao", "renda_media", "poder_aquisitivo",
    )
    cond = (F.col("municipio_cod_correios") == F.col("_p_mun")) & (F.col("regiao_nome") == F.col("_p_name"))
    return region_rows.join(prof, cond, "left").select(
        "arquivo", "geometry_index", "regiao_nome", "regiao_descricao",
        "area_ha", "populacao", "renda_media", "poder_aquisitivo",
    )
