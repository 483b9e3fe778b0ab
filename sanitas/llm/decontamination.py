"""Benchmark decontamination: documents that hold a benchmark item, also with edits.

An edit changes at most as many word runs as a run has words.  A span within the
allowed edits of an item therefore keeps a known number of the item's runs, wherever
the edits are.  Places that hold so many of them close together are confirmed by
their exact edit distance; no span within the allowed edits is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sanitas.llm.segments import mix64, segments, text_slices
from sanitas.llm.tables import read_table, stored

RUN_WORDS = 3
EXACT_BELOW = 8
MAX_EDITS_PERCENT = 20
ITEM_BLOCK = 5_000
_TABLE_BITS = 22


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    count = max(len(words) - size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count]
    return mix64(hashes, 51)


class ItemIndex:
    """Word runs of benchmark items, looked up by the runs of a text.

    With ``e`` edits allowed, an item of ``n`` words has runs of at most ``n // (e + 1)``
    words, so that at least one run outlives all edits.
    """

    def __init__(self, items: list[np.ndarray], edits: list[int]):
        lengths, self.edits = np.array([len(words) for words in items], np.int64), np.array(edits, np.int64)
        sizes = np.minimum(RUN_WORDS, lengths // (self.edits + 1))
        self.least = lengths - sizes + 1 - sizes * self.edits
        self.reach = lengths + self.edits
        self.tables = []
        for size in np.unique(sizes).tolist():
            numbers = np.flatnonzero(sizes == size)
            runs = [np.unique(_runs(items[number], size)) for number in numbers]
            keys, owners = np.concatenate(runs), np.repeat(numbers, [len(found) for found in runs])
            order = np.argsort(keys, kind="stable")
            table = np.zeros(1 << _TABLE_BITS, bool)
            table[keys >> np.uint64(64 - _TABLE_BITS)] = True
            self.tables.append((size, table, keys[order], owners[order]))

    def candidates(self, words: np.ndarray, rows: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(row, item, start, end) of the places in the texts ``words[rows[r]:rows[r + 1]]``
        that hold enough runs of an item."""
        found = []
        for size, table, keys, owners in self.tables:
            runs = _runs(words, size)
            places = np.flatnonzero(table[runs >> np.uint64(64 - _TABLE_BITS)])
            low, high = (np.searchsorted(keys, runs[places], side=side) for side in ("left", "right"))
            counts = high - low
            places = np.repeat(places, counts)
            items = owners[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(places))]
            texts = np.searchsorted(rows, places, side="right") - 1
            inside = places + size <= rows[texts + 1]
            places, items, texts = places[inside], items[inside], texts[inside]
            order = np.lexsort((places, items, texts))
            places, items, texts = places[order], items[order], texts[order]
            last = np.arange(len(places)) + self.least[items] - 1
            full = np.flatnonzero(last < len(places))
            last = last[full]
            close = (texts[full] == texts[last]) & (items[full] == items[last]) & (places[last] - places[full] <= self.reach[items[full]] - size)
            first, last = full[close], last[close]
            apart = (np.diff(texts[first]) != 0) | (np.diff(items[first]) != 0) | (np.diff(places[first]) > self.reach[items[first[1:]]])
            cuts = np.concatenate([[0], np.flatnonzero(apart) + 1, [len(first)]]) if len(first) else np.zeros(1, np.int64)
            begin, end = first[cuts[:-1]], last[cuts[1:] - 1]
            reach = self.reach[items[begin]]
            starts = np.maximum(places[begin] - reach, rows[texts[begin]])
            ends = np.minimum(places[end] + size + reach, rows[texts[begin] + 1])
            found += zip(texts[begin].tolist(), items[begin].tolist(), starts.tolist(), ends.tolist())
        return found


def nearest_span(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """(edits, start, end) of the part of ``words`` with the smallest edit distance to ``item``."""
    columns = np.arange(len(words) + 1)
    cost, origin = np.zeros(len(columns), np.int64), columns.copy()
    for row, word in enumerate(item, 1):
        change = np.concatenate([[row], cost[:-1] + (words != word)])
        skip = cost + 1
        best = np.minimum(change, skip)
        source = np.where(change <= skip, np.concatenate([[0], origin[:-1]]), origin)
        shifted = (best - columns) * (len(columns) + 1) + columns
        reach = np.minimum.accumulate(shifted)
        at = reach % (len(columns) + 1)
        cost, origin = best[at] + columns - at, source[at]
    end = int(np.argmin(cost))
    return int(cost[end]), int(origin[end]), end


LEAKS = "doc_id long, item_id long, start_word int, end_word int, edits int"


def _leak_finder(item_ids: list[int], items: list[np.ndarray], percent: int):
    allowed = [len(words) * percent // 100 if len(words) >= EXACT_BELOW else 0 for words in items]
    index = ItemIndex(items, allowed)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                words = segments(rows.column("text"), lower=True)
                best: dict[tuple[int, int], tuple[int, int, int]] = {}
                for row, number, low, high in index.candidates(words.hashes, words.rows):
                    known = best.get((row, number))
                    if known and known[0] == 0:
                        continue
                    edits, begin, end = nearest_span(items[number], words.hashes[low:high])
                    if edits <= allowed[number] and (not known or edits < known[0]):
                        offset = int(low - words.rows[row])
                        best[row, number] = edits, begin + offset, end + offset
                ids = rows.column("doc_id").to_pylist()
                found = [(ids[row], item_ids[number], begin, end, edits) for (row, number), (edits, begin, end) in best.items()]
                names = ["doc_id", "item_id", "start_word", "end_word", "edits"]
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                columns = zip(*found) if found else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return find


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, max_edits_percent: int = MAX_EDITS_PERCENT) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds with at most
    ``max_edits_percent`` word edits, with the place of the closest span.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``;
    other columns are ignored.  A-Z are folded.  Items of fewer than eight words must
    stand unchanged; null and empty ones are left out.  The items are the query set:
    they go to the tasks in blocks of ``ITEM_BLOCK``, each block against all documents.
    """
    texts = docs.select("doc_id", "text")
    leaks = texts.sparkSession.createDataFrame([], LEAKS)
    block: list[tuple[int, str]] = []
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == ITEM_BLOCK:
            leaks, block = leaks.union(_block_leaks(texts, block, max_edits_percent)), []
    return leaks.union(_block_leaks(texts, block, max_edits_percent)) if block else leaks


def _block_leaks(texts: DataFrame, block: list[tuple[int, str]], percent: int) -> DataFrame:
    words = segments(pa.array([text for _, text in block]), lower=True)
    spans = [words.hashes[start:end] for start, end in zip(words.rows[:-1], words.rows[1:])]
    filled = [i for i, span in enumerate(spans) if len(span)]
    finder = _leak_finder([block[i][0] for i in filled], [spans[i] for i in filled], percent)
    return texts.mapInArrow(finder, LEAKS) if filled else texts.sparkSession.createDataFrame([], LEAKS)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns pass unchanged."""
    leaks = stored(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents of ``folder``."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
