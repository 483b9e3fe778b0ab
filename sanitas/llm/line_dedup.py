"""Line deduplication by the blocks of lines that documents share.

A run is a group of successive lines that just reaches the least size of a block.
Every line of a common block stands in a run that lies inside the block and starts
or ends at that line.  So it is enough to know the first holder of each run: no two
documents need to be compared, and a run of a million documents makes no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sanitas.llm.segments import NEWLINE, mix64, segments, text_slices
from sanitas.llm.tables import fresh_name, read_table, stored

MIN_BLOCK_BYTES = 40
_BASE = 0x9E3779B97F4A7C15


def _runs(sizes: np.ndarray, rows: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the shortest runs of ``min_bytes`` from each line on and up to
    each line, within the texts ``rows[r]:rows[r + 1]``."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    lines = np.arange(len(sizes))
    begins, limits = np.repeat(rows[:-1], np.diff(rows)), np.repeat(rows[1:], np.diff(rows))
    ends = np.maximum(np.searchsorted(total, total[:-1] + min_bytes), lines + 1)
    starts = np.minimum(np.searchsorted(total, total[1:] - min_bytes, side="right") - 1, lines)
    onward, upward = ends <= limits, starts >= begins
    spans = np.concatenate([np.stack([lines, ends], axis=1)[onward], np.stack([starts, lines + 1], axis=1)[upward]])
    keys = np.unique(spans[:, 0] * (len(sizes) + 1) + spans[:, 1])
    return keys // (len(sizes) + 1), keys % (len(sizes) + 1)


def _run_rows(min_bytes: int):
    def run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                lines = segments(rows.column("text"), NEWLINE)
                sizes = lines.ends - lines.starts
                starts, ends = _runs(sizes, lines.rows, min_bytes)
                up, down = (
                    np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(sizes), base, np.uint64)]))
                    for base in (_BASE, pow(_BASE, -1, 1 << 64))
                )
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines.hashes * up[:-1])])
                hashes = mix64((sums[ends] - sums[starts]) * down[starts], 61)
                total = np.concatenate([[0], np.cumsum(sizes)])
                owners = np.searchsorted(lines.rows, starts, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").cast(pa.int64()).take(pa.array(owners)),
                        pa.array((starts - lines.rows[owners]).astype(np.int32)),
                        pa.array((ends - 1 - lines.rows[owners]).astype(np.int32)),
                        pa.array(hashes.view(np.int64)),
                        pa.array((total[ends] - total[starts]).astype(np.int32)),
                    ],
                    ["doc_id", "first", "last", "hash", "size"],
                )

    return run_rows


def common_lines(docs: DataFrame, min_bytes: int = MIN_BLOCK_BYTES) -> DataFrame:
    """``doc_id`` and the ``lines`` (0-based, empty lines not counted) that stand in a
    common block of ``min_bytes`` or more with an earlier document."""
    runs = stored(
        docs.select("doc_id", "text").mapInArrow(_run_rows(min_bytes), "doc_id long, first int, last int, hash long, size int"), "runs"
    )
    holders = stored(
        runs.groupBy("hash", "size")
        .agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("latest"))
        .where("latest > holder")
        .drop("latest"),
        "run-holders",
    )
    return (
        runs.join(holders, ["hash", "size"])
        .where("doc_id <> holder")
        .groupBy("doc_id")
        .agg(F.collect_list(F.sequence("first", "last")).alias("lines"))
        .select("doc_id", F.array_distinct(F.flatten("lines")).alias("lines"))
    )


@F.pandas_udf(StringType())
def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    def rest(text: str | None, lines: np.ndarray | None) -> str | None:
        if text is None or lines is None:
            return text
        gone, number, kept = set(lines.tolist()), -1, []
        for line in text.split("\n"):
            number += bool(line)
            if not line or number not in gone:
                kept.append(line)
        return "\n".join(kept)

    return pd.Series([rest(text, lines) for text, lines in zip(texts, dropped)], dtype=object)


def drop_common_lines(docs: DataFrame, min_bytes: int = MIN_BLOCK_BYTES, count_as: str | None = None) -> DataFrame:
    """``docs`` with the lines of common blocks removed from later documents.

    Later means a larger ``doc_id``.  The first holder of a line always keeps it, so
    no content is lost from the corpus.  A copy of an earlier document
    of ``min_bytes`` or more keeps an empty text.  Null and empty texts stay as they are, rows that share a
    ``doc_id`` count as one document, and all other columns pass unchanged.
    ``count_as`` names a column for the number of removed lines.
    """
    gone = fresh_name("dropped_lines", docs.columns)
    key = fresh_name("dropped_from", docs.columns)
    dropped = stored(common_lines(docs, min_bytes).toDF(key, gone), "common-lines")
    joined = docs.join(dropped.hint("merge"), docs["doc_id"] == dropped[key], "left")
    changed = _without(F.when(F.col(gone).isNotNull(), F.col("text")), F.col(gone))
    result = joined.withColumn("text", F.coalesce(changed, F.col("text")))
    if count_as:
        result = result.withColumn(count_as, F.coalesce(F.size(gone), F.lit(0)))
        return result.select(*docs.columns, count_as)
    return result.select(*docs.columns)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of ``folder`` without the lines that earlier documents hold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_common_lines(docs, count_as="lines_dropped").select("doc_id", "lines_dropped", "text")
