"""Merkle manifest of a dataset: one digest vouches for all rows.

Every row is a leaf.  The leaves of a source, in order, form a tree whose
nodes are digests of up to ``FAN`` children; the trees' roots form one more tree,
whose root is the dataset's digest.  Each built level is stored as node rows
that point at their parent.  To check a row, a recursive query climbs from its
leaf to the root, folding the row's digest with its siblings on the way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sanitas.llm.tables import stored

FAN = 3
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER_NODES = 50_000

CLIMB = """
WITH RECURSIVE climb (tree, place, doc_id, leaf, hop, node, digest, siblings) AS (
  SELECT tree, place, doc_id, leaf, hop, node, digest, CAST(NULL AS BINARY) FROM {claims}
  UNION ALL
  SELECT c.tree, c.place, CAST(NULL AS BIGINT), CAST(NULL AS BINARY), c.hop + 1, n.parent,
         unhex(sha2(lower(hex(concat(n.before, c.digest, n.after))), 256)), concat(n.before, n.after)
  FROM climb c JOIN {nodes} n ON c.node = n.node
)
SELECT * FROM climb LIMIT ALL
"""


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row.  Each value counts as its length in bytes, a colon and
    its text, and null as a dash, so no two rows read alike."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _joined(members: Column) -> Column:
    """The digests of ``members`` one after another."""
    return F.aggregate(members, F.unhex(F.lit("")), lambda text, member: F.concat(text, member["digest"]))


def _node(tree: Column, height: Column, place: Column) -> Column:
    return F.struct(tree.cast("int").alias("tree"), height.cast("int").alias("height"), place.cast("long").alias("place"))


def _above(tree: Column, height: int, place: Column, size: Column) -> Column:
    """The node at ``place``; a source's root is a leaf of the tree of roots, number 0."""
    root = _node(F.lit(0), F.lit(0), tree - 1)
    return F.when((size == 1) & (tree > 0), root).otherwise(_node(tree, F.lit(height), place))


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with the number of their source's ``tree``, from 1, their ``place`` in it
    and its ``size``.  Rows are sorted by range once; what comes before each range is
    told from one row per source and range."""
    order = ["source", "doc_id", "leaf"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.withColumn("seen", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "leaves")
    parts = rows.groupBy("source", "part").agg(F.min("seen").alias("first"), F.count("*").alias("rows"))
    of_source = Window.partitionBy("source")
    earlier = of_source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.select(
        F.col("source").alias("of_source"), F.col("part").alias("of_part"),
        F.dense_rank().over(Window.orderBy(F.col("source").asc_nulls_first())).alias("tree"),
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(of_source).alias("size"),
    ), "ranges")
    same = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("of_part"))
    return rows.join(parts, same).withColumn("place", F.col("seen") + F.col("shift"))


@dataclass(frozen=True)
class Manifest:
    """A stored manifest.

    ``leaves``: the rows with ``tree``, ``place`` and ``size`` of their tree.
    ``nodes``: ``node``, its ``parent``, and the digests of the siblings ``before`` and
    ``after`` it.  ``roots``: the digest of every tree; tree 0 is the dataset's.
    """

    leaves: DataFrame
    nodes: DataFrame
    roots: DataFrame


def build_manifest(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves`` (``source``, ``doc_id``, ``leaf`` digest, and columns to
    keep).  Rows that share a ``doc_id`` are leaves of their own, ordered by digest."""
    leaves = _placed(leaves)
    levels, roots = [], []

    def grow(level: DataFrame) -> None:
        """Store the levels above ``level`` (``tree``, ``place``, ``size``, ``digest``)."""
        height, largest = 0, level.agg(F.max("size")).first()[0] or 0
        while True:
            roots.append(level.where("size = 1").select("tree", "digest"))
            if largest <= 1:
                return
            runs = level.where("size > 1").groupBy("tree", "size", F.floor(F.col("place") / FAN).alias("run")).agg(
                F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("members")
            )
            height, largest = height + 1, -(-largest // FAN)
            runs = stored(runs.withColumn("size", F.ceil(F.col("size") / FAN)), "level")
            levels.append(runs.select(
                _above(F.col("tree"), height, F.col("run"), F.col("size")).alias("parent"), F.lit(height - 1).alias("height"),
                "tree", "members", F.posexplode("members").alias("position", "member"),
            ).select(
                _node(F.col("tree"), F.col("height"), F.col("member.place")).alias("node"), "parent",
                _joined(F.slice("members", 1, F.col("position"))).alias("before"),
                _joined(F.slice("members", F.col("position") + 2, FAN)).alias("after"),
            ))
            digest = F.unhex(F.sha2(_hex(_joined(F.col("members"))), 256))
            level = runs.select("tree", F.col("run").alias("place"), "size", digest.alias("digest"))

    def all_of(parts: list[DataFrame]) -> DataFrame:
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.union(part)
        return whole

    grow(leaves.select("tree", "place", "size", F.col("leaf").alias("digest")))
    subroots = stored(all_of(roots), "roots")
    trees = subroots.count()
    roots.clear()
    grow(subroots.select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(trees).alias("size"), "digest"))
    empty = subroots.where("false").select(
        _node(F.lit(0), F.lit(0), F.lit(0)).alias("node"), _node(F.lit(0), F.lit(0), F.lit(0)).alias("parent"),
        F.col("digest").alias("before"), F.col("digest").alias("after"))
    return Manifest(leaves, stored(all_of([empty, *levels]), "nodes"), stored(subroots.union(all_of(roots)), "roots"))


def climb(manifest: Manifest, claim: str, upper_nodes: int = UPPER_NODES) -> DataFrame:
    """For every leaf of ``manifest``: ``doc_id``, ``leaf``, ``tree``, the ``siblings`` on its way
    to the root, and ``folded``, the root that follows from the digest in column ``claim``.

    All leaves meet in the few nodes near the root, so the climb has two legs.  On
    the lower one every node has few leaves below it, and the levels are joined by
    shuffling.  The levels above, ``upper_nodes`` nodes at most, go to every task.
    """
    spark = manifest.leaves.sparkSession
    widths = manifest.nodes.groupBy(F.when(F.col("node.tree") > 0, F.col("node.height")).otherwise(99).alias("height")).count()
    border, held = 99, 0
    for height, width in sorted(widths.collect(), reverse=True):
        if held + width > upper_nodes:
            break
        border, held = height, held + width
    upper = (F.col("node.tree") == 0) | (F.col("node.height") >= border)
    start = _above(F.col("tree"), 0, F.col("place"), F.col("size"))
    claims = manifest.leaves.select(
        "tree", "place", "doc_id", "leaf", F.lit(0).alias("hop"), start.alias("node"), F.col(claim).alias("digest"))
    lower = stored(spark.sql(CLIMB, claims=claims, nodes=manifest.nodes.where(~upper)), "lower-leg")
    near = manifest.nodes.where(upper)
    rest = spark.sql(CLIMB, claims=lower.where(upper), nodes=F.broadcast(near) if held else near)
    return (
        lower.union(rest.where("siblings IS NOT NULL"))
        .groupBy("tree", "place")
        .agg(
            F.max("doc_id").alias("doc_id"), F.max("leaf").alias("leaf"), F.max_by("digest", "hop").alias("folded"),
            F.array_sort(F.collect_list(F.when(F.col("siblings").isNotNull(), F.struct("hop", F.col("siblings").alias("digest"))))).alias("way"),
        )
        .select("doc_id", "leaf", "tree", _joined(F.col("way")).alias("siblings"), "folded")
    )


def proofs(docs: DataFrame, tampered: Column) -> DataFrame:
    """Build the manifest of ``docs`` and check each row's ``tampered`` text against it.

    One row per row of ``docs``: ``doc_id``, ``leaf``, ``subroot`` of its source, ``root``,
    ``proof_sha256`` over the siblings on its way, ``folded_root`` that follows from
    the tampered row, and ``verified``, whether that is the root.  Null is a source of
    its own, first in order, and null values differ from empty ones.  A row that
    tampering leaves as it was is verified.  Other columns are ignored; an empty
    table gives an empty result.
    """
    values = [F.col(name) for name in COLUMNS]
    leaves = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", row_digest(*values).alias("leaf"),
        row_digest(*values[:-1], tampered).alias("claim"),
    )
    manifest = build_manifest(leaves)
    subroots = manifest.roots.where("tree > 0").select("tree", _hex(F.col("digest")).alias("subroot"))
    root = manifest.roots.where("tree = 0").select(_hex(F.col("digest"))).first()
    root = F.lit(root[0] if root else None).cast("string")
    return climb(manifest, "claim").join(subroots, "tree").select(
        "doc_id", _hex(F.col("leaf")).alias("leaf"), "subroot", root.alias("root"),
        F.sha2(_hex(F.col("siblings")), 256).alias("proof_sha256"), _hex(F.col("folded")).alias("folded_root"),
        (_hex(F.col("folded")) == root).alias("verified"),
    )
