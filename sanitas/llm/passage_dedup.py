"""Passages that documents share, also with edits, by collinear chaining.

Every run of a few words is a seed.  A seed that several documents hold links each
of them to its first holder.  Longer runs of shared seeds have their own first holder,
as their parts may first stand in different documents.  Documents with several links
close together or with a long run in common are compared with each other: the blocks of words they share are chained in order with
gap costs, and the words between and around the blocks of a chain are aligned to
tell where the passage ends and how alike its two versions are.
"""

from __future__ import annotations

import functools
import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.packing import packed, unpacked
from sanitas.llm.segments import mix64, segments, text_slices
from sanitas.llm.tables import Store, passing_tables, read_table, row_slices, stored

SEED_WORDS = 4
SEED_PARTS = 2
BUCKET_WORDS = 1_000_000
MIN_BUCKETS = 64
MIN_WORDS = 40
MIN_PERCENT = 80
GAP_COST = 0.1
END_WORDS = 64
ALL_REPEATS = 8

Block = tuple[int, int, int]


def _seeds(codes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``SEED_WORDS`` words."""
    count = max(len(codes) - SEED_WORDS + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for k in range(SEED_WORDS):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + count]
    return mix64(hashes, 71)


def _code_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text four bytes for each word."""
    for batch in batches:
        for rows in text_slices(batch):
            words = segments(rows.column("text"), lower=True)
            codes = (words.hashes >> np.uint64(32)).astype(np.uint32)
            spans = [codes[start:end].tobytes() for start, end in zip(words.rows[:-1], words.rows[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(spans, pa.binary())], ["doc_id", "codes"])


def _seed_rows(part: int, buckets: int):
    """The seeds whose hash falls into one of ``SEED_PARTS`` parts, with their places."""

    def seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in itertools.chain.from_iterable(text_slices(batch, "codes") for batch in batches):
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint32)
            sizes = np.asarray(pc.binary_length(batch.column("codes"))).astype(np.int64) // codes.itemsize
            ends = np.cumsum(sizes)
            seeds = _seeds(codes)
            chosen = np.flatnonzero(seeds % np.uint64(SEED_PARTS) == part)
            rows = np.searchsorted(ends, chosen, side="right")
            whole = chosen + SEED_WORDS <= ends[rows]
            chosen, rows = chosen[whole], rows[whole]
            yield packed(
                seeds[chosen] // np.uint64(SEED_PARTS) % np.uint64(buckets),
                {
                    "docs": np.asarray(batch.column("doc_id"))[rows],
                    "here": (chosen - (ends - sizes)[rows]).astype(np.int32),
                    "seeds": seeds[chosen],
                },
            )

    return seed_rows


def _links(buckets: int):
    """The seeds of a bucket that several documents hold, with their first holders, dealt
    by document.  Half of a seed's hash is kept, as much as a word has."""

    def links(rows: pa.Table) -> pa.Table:
        seeds = unpacked(rows, "seeds", np.uint64)
        order = np.argsort(seeds)
        seeds, docs, here = seeds[order], unpacked(rows, "docs", np.int64)[order], unpacked(rows, "here", np.int32)[order]
        starts = np.flatnonzero(np.concatenate([[True], seeds[1:] != seeds[:-1]]))
        first, last = np.minimum.reduceat(docs, starts), np.maximum.reduceat(docs, starts)
        sizes = np.diff(np.append(starts, len(seeds)))
        shared = np.repeat(last > first, sizes)
        docs = docs[shared]
        columns = {"docs": docs, "holders": np.repeat(first, sizes)[shared], "here": here[shared], "seeds": (seeds[shared] >> np.uint64(32)).astype(np.uint32)}
        return pa.Table.from_batches([packed(mix64(docs.view(np.uint64)) % np.uint64(buckets), columns)])

    return links


def _close_pairs(rows: np.ndarray, holders: np.ndarray, here: np.ndarray, min_words: int) -> np.ndarray:
    """Rows and holders with two links that don't overlap within ``min_words`` words.
    A passage of 40 words with 8 edits still has five equal seeds, so two such."""
    order = np.lexsort((here, holders, rows))
    rows, holders, here = rows[order], holders[order], here[order]
    new = np.concatenate([[False], (np.diff(rows) != 0) | (np.diff(holders) != 0)])[: len(rows)]
    places = (np.cumsum(new) << 32) + here
    following = np.append(places, np.iinfo(np.int64).max)[np.searchsorted(places, places + SEED_WORDS)]
    close = following - places < min_words
    return np.unique(np.stack([rows[close], holders[close]], axis=1), axis=0)


def _long_runs(rows: np.ndarray, here: np.ndarray, seeds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of the runs of ``min_words`` words whose seeds other documents hold too."""
    size = max(min_words - SEED_WORDS, 0)
    order = np.lexsort((here, rows))
    rows, here, seeds = rows[order], here[order], seeds[order].astype(np.uint64)
    count = max(len(rows) - size, 0)
    whole = (rows[:count] == rows[size:]) & (here[size:] - here[:count] == size)
    hashes = np.zeros(count, np.uint64)
    for step in [*range(0, size, SEED_WORDS), size]:
        hashes = mix64(hashes ^ seeds[step : step + count], 72)
    return rows[:count][whole], hashes[whole].view(np.int64)


def _candidates(min_words: int):
    """Per document of a bucket the holders to compare it with, and the long runs to look up."""

    def candidates(links: pa.Table) -> pa.Table:
        docs, rows = np.unique(unpacked(links, "docs", np.int64), return_inverse=True)
        holders, here, seeds = unpacked(links, "holders", np.int64), unpacked(links, "here", np.int32), unpacked(links, "seeds", np.uint32)
        other = holders != docs[rows]
        pairs = _close_pairs(rows[other], holders[other], here[other], min_words)
        owners, runs = _long_runs(rows, here, seeds, min_words)
        return pa.table(
            {
                "doc_id": docs[np.concatenate([pairs[:, 0], owners])],
                "holder": pa.concat_arrays([pa.array(pairs[:, 1]), pa.nulls(len(runs), pa.int64())]),
                "run": pa.concat_arrays([pa.nulls(len(pairs), pa.int64()), pa.array(runs)]),
            }
        )

    return candidates


def shared_blocks(here: np.ndarray, there: np.ndarray) -> list[Block]:
    """(place here, place there, words) of the words that end equal seeds, successive
    ones joined.  A seed that stands more than ``ALL_REPEATS`` times there pairs its
    repeats in order, so texts of repeated words make no square of links."""
    own, other = _seeds(here), _seeds(there)
    order = np.argsort(other, kind="stable")
    low, high = np.searchsorted(other[order], own), np.searchsorted(other[order], own, side="right")
    counts = high - low
    places = np.repeat(np.arange(len(own)), np.where(counts > ALL_REPEATS, 1, counts))
    turns = np.arange(len(places)) - np.searchsorted(places, places)
    many = np.flatnonzero(counts[places] > ALL_REPEATS)
    if len(many):
        sought = own[places[many]]
        rank = np.argsort(sought, kind="stable")
        turns[many[rank]] = np.arange(len(many)) - np.searchsorted(sought[rank], sought[rank])
        turns %= counts[places]
    partners = order[low[places] + turns]
    order = np.lexsort((places, partners - places))
    places, partners = places[order], partners[order]
    cuts = np.flatnonzero((np.diff(places) != 1) | (np.diff(partners) != 1)) + 1
    starts = np.concatenate([[0], cuts]) if len(places) else cuts
    sizes = np.diff(np.append(starts, len(places)))
    shift = SEED_WORDS - 1
    return list(zip((places[starts] + shift).tolist(), (partners[starts] + shift).tolist(), sizes.tolist()))


def chains(blocks: list[Block]) -> Iterator[list[Block]]:
    """Best chains of blocks that follow each other on both sides.

    A block is worth its words; a gap costs ``GAP_COST`` for each word it skips on
    either side.  As that cost splits into a part of either end, the best
    predecessor is a prefix maximum over the ends there, kept in a Fenwick tree.
    """
    blocks = sorted(blocks)
    ends = np.unique([there + size for _, there, size in blocks])
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(ends) + 1)
    scores, previous, waiting = [], [], []
    for number, (here, there, size) in enumerate(blocks):
        while waiting and waiting[0][0] <= here:
            end, done = heapq.heappop(waiting)
            end_there = blocks[done][1] + blocks[done][2]
            entry = (scores[done] + GAP_COST * (end + end_there), done)
            rank = int(np.searchsorted(ends, end_there)) + 1
            while rank < len(tree):
                tree[rank] = max(tree[rank], entry)
                rank += rank & -rank
        best, rank = (-np.inf, -1), int(np.searchsorted(ends, there, side="right"))
        while rank:
            best = max(best, tree[rank])
            rank -= rank & -rank
        gain = best[0] - GAP_COST * (here + there)
        scores.append(size + SEED_WORDS - 1 + max(gain, 0.0))
        previous.append(best[1] if gain > 0 else -1)
        heapq.heappush(waiting, (here + size, number))
    used: set[int] = set()
    for number in sorted(range(len(blocks)), key=lambda n: -scores[n]):
        chain = []
        while number >= 0 and number not in used:
            used.add(number)
            chain.append(blocks[number])
            number = previous[number]
        if chain:
            yield chain[::-1]


def equal_words(left: np.ndarray, right: np.ndarray) -> list[Block]:
    """Blocks of equal words in an alignment of two short code arrays with the fewest edits.

    Each row of the edit distances is held as bits: whether a distance equals the one
    diagonally before it, and whether it exceeds or falls below its neighbours by one."""
    if not len(left) or not len(right):
        return []
    places: dict[int, int] = {}
    for column, code in enumerate(right.tolist()):
        places[code] = places.get(code, 0) | 1 << column
    every = (1 << len(right)) - 1
    more, less, rows = every, 0, []
    for code in left.tolist():
        equal = places.get(code, 0)
        same = ((((equal & more) + more) ^ more) | equal | less) & every
        above = less | every & ~(same | more)
        rows.append((equal, equal | ~same, above))
        below, raised = (same & more) << 1, above << 1 | 1
        more, less = (below | ~(same | raised)) & every, raised & same
    found, row, column = [], len(left) - 1, len(right) - 1
    while row >= 0 and column >= 0:
        equal, diagonal, above = rows[row]
        if diagonal >> column & 1:
            if equal >> column & 1:
                found.append((row, column, 1))
            row, column = row - 1, column - 1
        elif above >> column & 1:
            row -= 1
        else:
            column -= 1
    return found[::-1]


def _shared_prefix(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    different = np.flatnonzero(left[:size] != right[:size])
    return int(different[0]) if len(different) else size


def _ahead(here: np.ndarray, there: np.ndarray) -> list[Block]:
    """Equal words at the start of two texts, aligned over ``END_WORDS`` words past the
    first edit.  The alignment runs backwards, so of equally good ones it takes the
    one whose equal words stand nearest to the start."""
    same = _shared_prefix(here, there)
    here, there = here[same : same + END_WORDS], there[same : same + END_WORDS]
    more = equal_words(here[::-1], there[::-1])
    return [(0, 0, same), *((same + len(here) - place - 1, same + len(there) - partner - 1, 1) for place, partner, _ in reversed(more))]


def align(chain: list[Block], here: np.ndarray, there: np.ndarray) -> list[Block]:
    """Blocks of equal words along a chain, between its blocks and past both ends."""
    start, start_there, _ = chain[0]
    before = _ahead(here[:start][::-1], there[:start_there][::-1])
    found = [(start - place - size, start_there - partner - size, size) for place, partner, size in reversed(before)]
    end, end_there = start, start_there
    for place, partner, size in chain:
        left, right = here[end:place], there[end_there:partner]
        if min(len(left), len(right)) > 2 * END_WORDS:
            gap = _ahead(left[:END_WORDS], right[:END_WORDS])
            back = _ahead(left[: -END_WORDS - 1 : -1], right[: -END_WORDS - 1 : -1])
            gap += [(len(left) - a - n, len(right) - b - n, n) for a, b, n in reversed(back)]
        else:
            gap = equal_words(left, right)
        found += [(end + a, end_there + b, n) for a, b, n in gap]
        found.append((place, partner, size))
        end, end_there = place + size, partner + size
    found += [(end + a, end_there + b, n) for a, b, n in _ahead(here[end:], there[end_there:])]
    return [block for block in found if block[2]]


def _may_hold_passage(chain: list[Block], here: np.ndarray, there: np.ndarray, min_words: int, min_percent: int) -> bool:
    """Whether ``min_words`` words within reach of a chain's alignment have ``min_percent``
    that occur there at all.  Every passage has, so chains without need no alignment."""
    (start, start_there, _), (last, last_there, size) = chain[0], chain[-1]
    end, end_there = last + size, last_there + size
    before = _shared_prefix(here[:start][::-1], there[:start_there][::-1]) + END_WORDS
    after = _shared_prefix(here[end:], there[end_there:]) + END_WORDS
    here = here[max(start - before, 0) : end + after]
    known = np.sort(there[max(start_there - before, 0) : end_there + after])
    occurs = known[np.minimum(np.searchsorted(known, here), len(known) - 1)] == here
    value = np.concatenate([[0], np.cumsum(100 * occurs - min_percent)])
    return bool((value[min_words:] >= np.minimum.accumulate(value)[: max(len(value) - min_words, 0)]).any())


def _related(blocks: list[Block], gaps: np.ndarray, min_words: int) -> Iterator[tuple[int, int]]:
    """First and last block of each part without unrelated text.  An equal word counts
    two and an edit minus one; a part ends at its highest score, once the score fell
    by ``min_words`` or below zero."""
    start = 0
    while start < len(blocks):
        score = top = 2 * blocks[start][2]
        best = start
        for number in range(start + 1, len(blocks)):
            score -= int(gaps[number])
            if score < 0 or top - score >= min_words:
                break
            score += 2 * blocks[number][2]
            if score >= top:
                top, best = score, number
        yield start, best
        start = best + 1


def _longest(sizes: np.ndarray, gaps: np.ndarray, min_percent: int) -> tuple[int, int]:
    """First and last block of the longest part with ``min_percent`` equal words."""
    ends, edits = np.cumsum(sizes), np.cumsum(gaps)
    value = (100 - min_percent) * ends - min_percent * edits
    lowest = np.minimum.accumulate(value - (100 - min_percent) * sizes)
    first = np.searchsorted(-lowest, -value)
    last = int(np.argmax(ends + edits - (ends - sizes + edits)[first]))
    return int(first[last]), last


def passages(blocks: list[Block], min_words: int, min_percent: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(start, end, start there, end there, edits) of the passages in aligned blocks."""
    here, there, sizes = np.array(blocks, np.int64).T
    gaps = np.maximum(here[1:] - (here + sizes)[:-1], there[1:] - (there + sizes)[:-1])
    gaps = np.concatenate([[0], gaps])
    parts = list(_related(blocks, gaps, min_words))
    while parts:
        low, high = parts.pop()
        if min(here[high] + sizes[high] - here[low], there[high] + sizes[high] - there[low]) < min_words:
            continue
        first, last = _longest(sizes[low : high + 1], gaps[low : high + 1], min_percent)
        first, last = first + low, last + low
        parts += [(a, b) for a, b in ((low, first - 1), (last + 1, high)) if a <= b]
        start, start_there = int(here[first]), int(there[first])
        end, end_there = int(here[last] + sizes[last]), int(there[last] + sizes[last])
        if min(end - start, end_there - start_there) >= min_words:
            yield start, end, start_there, end_there, int(gaps[first + 1 : last + 1].sum())


PASSAGES = "doc_id long, start_word int, end_word int, source_doc_id long, source_start int, source_end int, edits int"


def _aligned(min_words: int, min_percent: int):
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = ["doc_id", "start_word", "end_word", "source_doc_id", "source_start", "source_end", "edits"]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        for batch in itertools.chain.from_iterable(map(row_slices, batches)):
            found = []
            for doc_id, holder, here, there in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "holder", "here", "there"))):
                spans = shared_spans(np.frombuffer(here, np.uint32), np.frombuffer(there, np.uint32), min_words, min_percent)
                found += [(doc_id, start, end, holder, *source) for start, end, *source in spans]
            columns = zip(*found) if found else [[]] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], fields)

    return aligned


def shared_spans(here: np.ndarray, there: np.ndarray, min_words: int, min_percent: int) -> list[tuple[int, int, int, int, int]]:
    """Passages of two texts, given as word codes; none lies inside another one."""
    found: list[tuple[int, int, int, int, int]] = []
    for chain in chains(shared_blocks(here, there)):
        first, last = chain[0][0], chain[-1][0] + chain[-1][2]
        known = any(start <= first and last <= end for start, end, *_ in found)
        if not known and last - first > SEED_WORDS and _may_hold_passage(chain, here, there, min_words, min_percent):
            found += passages(align(chain, here, there), min_words, min_percent)
    return found


def _first_holders(rows: DataFrame, key: str) -> DataFrame:
    """The smallest ``doc_id`` of each ``key`` that several documents hold."""
    ends = rows.groupBy(key).agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last"))
    return ends.where("last > holder").drop("last")


def _shared_seeds(words: DataFrame, store: Store) -> DataFrame:
    """The seeds that several documents hold, with their places and first holders, packed
    in buckets of documents.

    All seeds take several times the room of the texts, so they are shuffled in
    ``SEED_PARTS`` turns, each of which frees its files.  The number of buckets grows
    with the texts, so that each stays small."""
    size = words.agg(F.sum(F.octet_length("codes"))).first()[0] or 0
    buckets = max(MIN_BUCKETS, size // 4 // BUCKET_WORDS)
    parts = []
    for part in range(SEED_PARTS):
        seeds = words.mapInArrow(_seed_rows(part, buckets), "bucket long, docs binary, here binary, seeds binary")
        links = seeds.groupBy("bucket").applyInArrow(_links(buckets), "bucket long, docs binary, holders binary, here binary, seeds binary")
        parts.append(store(links, "shared-seeds"))
    return functools.reduce(DataFrame.unionAll, parts)


def _partners(words: DataFrame, min_words: int) -> DataFrame:
    """Pairs of a document and an earlier ``holder`` that may share a passage."""
    with passing_tables(words.sparkSession) as store:
        links = _shared_seeds(words, store).groupBy("bucket")
        found = store(links.applyInArrow(_candidates(min_words), "doc_id long, holder long, run long"), "candidates")
        runs = found.where("run IS NOT NULL").select("doc_id", "run")
        whole = runs.join(_first_holders(runs, "run"), "run").where("doc_id <> holder").select("doc_id", "holder")
        close = found.where("holder IS NOT NULL").select("doc_id", "holder")
        return stored(close.union(whole).distinct(), "partners")


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that an earlier document holds too.

    One row per passage of ``min_words`` or more with ``min_percent`` equal words:
    ``doc_id`` with the words from ``start_word`` up to ``end_word``, the earlier
    ``source_doc_id`` with its own span, and the word ``edits`` between them.  A
    passage of a thousand documents gives a row for each but the first.  A-Z are
    folded; null, empty and short texts have no passages; other columns are ignored.
    """
    words = stored(docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(_code_rows, "doc_id long, codes binary"), "words")
    partners = _partners(words, min_words)
    # Joined by document last: a holder may have very many partners, which would meet in one task.
    return (
        partners.join(words.toDF("holder", "there"), "holder")
        .join(words.toDF("doc_id", "here"), "doc_id")
        .mapInArrow(_aligned(min_words, min_percent), PASSAGES)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the documents of ``folder`` that earlier documents hold."""
    return shared_passages(read_table(spark, folder, "documents"))
