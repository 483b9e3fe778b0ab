"""Near-duplicate documents by min-max hashing.

Every permutation of the shingle space gives two signature values, the smallest
and the largest shingle under it, for one evaluation.  Documents that agree in a
band of values share a bucket; links are confirmed on the full shingle sets.

A bucket of very many documents is not compared pair by pair.  First every
member meets one pivot, the member that collides most and so lies nearest to the
middle of its group.  Only documents that stay outside the bucket's largest
linked component are then compared with all its members, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.components import components
from sanitas.llm.segments import mix64, segments, text_slices
from sanitas.llm.tables import read_table, stored

BANDS = 32
BAND_VALUES = 6
_PERMUTATIONS = BANDS * BAND_VALUES // 2
_FLIPS = (mix64(np.arange(_PERMUTATIONS, dtype=np.uint64), 11) >> np.uint64(32)).astype(np.uint32)[:, None]
_FACTORS = (mix64(np.arange(_PERMUTATIONS, dtype=np.uint64), 12) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
_BLOCK = 2048
GROUP_ROWS = 128


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles.  Fewer
    words make one shingle, no words none."""
    words = segments(texts, lower=True)
    count = max(len(words.hashes) - width + 1, 0)
    rolled = np.zeros(count, np.uint64)
    for k in range(width):
        rolled = mix64(rolled ^ words.hashes[k : k + count], 21)
    for start, end in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
        if end - start >= width:
            yield np.unique(rolled[start : end - width + 1])
        elif end > start:
            short = np.zeros(1, np.uint64)
            for value in words.hashes[start:end]:
                short = mix64(short ^ value, 22)
            yield short
        else:
            yield np.empty(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minima of all permutations, then their maxima."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(_PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    high = np.zeros(_PERMUTATIONS, np.uint32)
    for start in range(0, len(short), _BLOCK):
        permuted = (short[None, start : start + _BLOCK] ^ _FLIPS) * _FACTORS
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return np.concatenate([low, high])


def _buckets(signatures: np.ndarray) -> np.ndarray:
    """One bucket key per band and row; equal keys mean equal values in the same band."""
    values = signatures.reshape(len(signatures), BANDS, BAND_VALUES).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signatures), BANDS))
    for k in range(BAND_VALUES):
        keys = mix64(keys ^ values[:, :, k], 31)
    return keys.view(np.int64)


SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>"


def _sketcher(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                sizes, prints, signatures = [], [], []
                for shingles in shingle_sets(rows.column("text"), width):
                    sizes.append(len(shingles))
                    prints.append((mix64(shingles, 41).sum(), mix64(shingles, 42).sum()))
                    signatures.append(signature(shingles))
                keys = _buckets(np.stack(signatures))
                prints = np.array(prints, np.uint64).view(np.int64)
                offsets = np.arange(len(keys) + 1, dtype=np.int32) * BANDS
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").cast(pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(prints[:, 0]),
                        pa.array(prints[:, 1]),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel())),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "buckets"],
                )

    return sketch


def _confirmer(width: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text_a", 4 << 20):
                similar = []
                for left, right in zip(shingle_sets(rows.column("text_a"), width), shingle_sets(rows.column("text_b"), width)):
                    common = len(left) + len(right) - len(np.union1d(left, right))
                    similar.append(100 * common >= percent * (len(left) + len(right) - common))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("a"), rows.column("b"), pa.array(similar, pa.bool_())], ["a", "b", "similar"]
                )

    return confirm


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set of ``left`` with every set of ``right``."""
    counts = np.zeros((len(left), len(right)), np.float32)
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for start in range(0, len(both), 4096):
        part = both[start : start + 4096]
        sides = []
        for sets in (left, right):
            present = np.zeros((len(sets), len(part)), np.float32)
            for row, values in zip(present, sets):
                row[np.searchsorted(part, np.intersect1d(values, part, assume_unique=True))] = 1
            sides.append(present)
        counts += sides[0] @ sides[1].T
    return counts


def _block_linker(width: int, percent: int):
    def link(block: pa.Table) -> pa.Table:
        ids = block.column("doc_id").to_numpy()
        sets = [s for chunk in block.column("text").chunks for s in shingle_sets(chunk, width)]
        loose = block.column("loose").to_numpy()
        rows, columns = np.flatnonzero(loose), np.flatnonzero(~loose)
        found = (np.empty(0, np.int64),) * 2
        if len(rows) and len(columns):
            common = common_counts([sets[i] for i in rows], [sets[i] for i in columns])
            sizes = np.array([len(s) for s in sets])
            union = sizes[rows][:, None] + sizes[columns][None, :] - common
            a, b = np.nonzero(100 * common >= percent * union)
            found = ids[rows[a]], ids[columns[b]]
        return pa.table({"a": found[0], "b": found[1]})

    return link


def _links_of_loose_members(members: DataFrame, linked: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between a bucket's members outside its largest component and all its members."""
    labelled = members.join(linked, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    sizes = labelled.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    split = (
        sizes.groupBy("bucket")
        .agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
        .where("n > main.n and n > 2")
        .select("bucket", "main.component", F.ceil(F.col("n") / GROUP_ROWS).alias("parts"),
                F.ceil((F.col("n") - F.col("main.n")) / GROUP_ROWS).alias("loose_parts"))
        .withColumnRenamed("component", "main")
    )
    draw = F.xxhash64("doc_id") % (1 << 30) + (1 << 30)
    open_buckets = labelled.join(split, "bucket")
    every = open_buckets.select(
        "bucket", "doc_id", F.lit(False).alias("loose"), (draw % F.col("parts")).alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("loose_parts") - 1)).alias("loose_part"),
    )
    loose = open_buckets.where("component <> main").select(
        "bucket", "doc_id", F.lit(True).alias("loose"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        (draw % F.col("loose_parts")).alias("loose_part"),
    )
    blocks = every.union(loose).join(texts, "doc_id")
    return blocks.groupBy("bucket", "part", "loose_part").applyInArrow(_block_linker(width, percent), "a long, b long").where("a <> b")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable over links) and ``kept``.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` or more.  A-Z are folded; a text of fewer
    words is one shingle; null, empty and blank texts have no shingle and no
    links.  A pair at exactly 80 percent shares no bucket with a chance below
    0.0001.  Equal sets form one class that takes part once.  Other columns are
    ignored; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    sketches = stored(texts.mapInArrow(_sketcher(width), SKETCH), "sketches")
    sets = ["set_a", "set_b", "n_shingles"]
    classes = stored(sketches.where("n_shingles > 0").groupBy(*sets).agg(F.min("doc_id").alias("first_id")), "classes")
    first = classes.select(F.col("first_id").alias("doc_id"))
    entries = stored(sketches.join(first, "doc_id").select("doc_id", F.explode("buckets").alias("bucket")), "entries")
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(entries.join(shared, "bucket"), "members")
    scores = members.groupBy("doc_id").agg(F.sum("n").alias("score"))
    candidates = stored(texts.join(scores, "doc_id"), "candidates")
    scored = members.join(candidates.select("doc_id", "score"), "doc_id")
    pivots = scored.groupBy("bucket").agg(F.max(F.struct("score", "doc_id")).alias("pivot"))
    pairs = (
        members.join(pivots, "bucket")
        .select(F.col("doc_id").alias("a"), F.col("pivot.doc_id").alias("b"))
        .where("a <> b")
        .distinct()
    )
    bodies = candidates.select("doc_id", "text")
    confirmed = pairs.join(bodies.toDF("a", "text_a"), "a").join(bodies.toDF("b", "text_b"), "b").mapInArrow(
        _confirmer(width, percent), "a long, b long, similar boolean"
    )
    links = stored(confirmed.where("similar").select("a", "b"), "links")
    linked = components(links)
    more = stored(_links_of_loose_members(members, linked, bodies, width, percent), "more-links")
    linked = components(linked.toDF("a", "b").union(more))
    labelled = classes.join(linked, F.col("first_id") == F.col("node"), "left").select(
        *sets, F.coalesce("component", "first_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(labelled, sets, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; all columns pass unchanged."""
    dropped = stored(near_duplicate_groups(docs, width, percent).where("not kept").select("doc_id"), "dropped")
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among the documents of ``folder``, on two-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), width=2)
