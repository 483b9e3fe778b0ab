"""Language-model scores by deleted interpolation of word n-grams.

Counts come from the learning documents.  One in ten of these is set aside
("deleted"): counts of the others predict its words, and expectation-maximisation
finds the weights that predict them best.  A word's estimate mixes its share of all
words with an equal share for every word, one unseen word included.  A pair's
estimate mixes the word's share after the word before it with the estimate of the
word alone; the weight depends on how frequent the word before is.

Every word and every pair of neighbours is counted.  Texts are coded in slices of
bounded size; a slice asks for the count of each of its words and pairs once, however
often they occur, and the answers come back to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.packing import packed, unpacked
from sanitas.llm.sampling import fold
from sanitas.llm.segments import mix64, segments, text_slices
from sanitas.llm.tables import Store, passing_tables, read_table, stored

# Bytes of text in a slice, and words in a bucket of counts: what one step of a task holds.
SLICE_BYTES, BUCKET_WORDS = 4 << 20, 1 << 19
# Keys of words are even, those of pairs odd.
_PAIR = np.uint64(1)
_END = np.uint64(0x5851F42D4C957F2C)
_PIECE = 1 << 20
_CODED = "deleted boolean, doc_ids array<long>, sizes array<long>, tokens long, words binary, places binary"


@dataclass
class WordModel:
    """What scoring needs: the ``counts`` of all words and pairs as a stored table, and
    the weights.  ``context_weight`` has one entry per frequency bucket of the word before."""

    counts: DataFrame
    bits: int
    slice_bytes: int
    bucket_words: int
    total: int = 0
    distinct: int = 0
    word_weight: float = 0.0
    context_weight: np.ndarray = field(default_factory=lambda: np.zeros(64))

    def word_estimate(self, n):
        """Probability of a word that was counted ``n`` times, by itself."""
        return self.word_weight * n / max(self.total, 1) + (1 - self.word_weight) / (self.distinct + 1)


def _bytes(values: np.ndarray) -> pa.Array:
    """All ``values`` packed into one row, which is there for no values too."""
    return packed(np.zeros(len(values), np.int64), {"values": values}).column("values") if len(values) else pa.array([b""], pa.binary())


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words of each text, then of its end, and their number per text."""
    found = segments(texts, lower=True)
    return np.insert(found.hashes & ~_PAIR, found.rows[1:], _END), np.diff(found.rows) + 1


def _coder(slice_bytes: int):
    """Texts as numbers: the distinct words of a slice, and the place of every word among them."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit=slice_bytes):
                for deleted in (False, True):
                    docs = part.filter(pc.equal(part.column("deleted"), deleted))
                    if not docs.num_rows:
                        continue
                    words, sizes = map(np.concatenate, zip(*(_words(few.column("text")) for few in text_slices(docs, limit=_PIECE))))
                    distinct, places = np.unique(words, return_inverse=True)
                    yield pa.RecordBatch.from_pydict({
                        "deleted": pa.array([deleted]),
                        "doc_ids": pa.array([docs.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                        "sizes": pa.array([sizes], pa.list_(pa.int64())),
                        "tokens": pa.array([len(words)]),
                        "words": _bytes(distinct),
                        "places": _bytes(places.astype(np.uint32)),
                    })

    return code


def _coded(docs: DataFrame, slice_bytes: int, store: Store) -> DataFrame:
    """Slices of ``docs`` (``doc_id``, ``text``, ``deleted``), each with a number of its own."""
    return store(docs.mapInArrow(_coder(slice_bytes), _CODED).withColumn("slice", F.monotonically_increasing_id()), "coded-texts")


def _read(row: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a coded slice, the place of every word among them, and the pair
    it forms with the word before.  Before the first word of a text stands the end of another one."""
    distinct, places = unpacked(row, "words", np.uint64), unpacked(row, "places", np.uint32)
    words = distinct[places]
    with np.errstate(over="ignore"):
        return distinct, places, mix64(mix64(np.roll(words, 1), 1) + words) | _PAIR


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of an ordered array begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[_starts(keys)]


def _bucket(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def _bucket_bits(coded: DataFrame, bucket_words: int) -> int:
    """Buckets are ranges of keys.  Their number grows with the texts, so their size doesn't."""
    words = coded.agg(F.sum("tokens")).first()[0] or 0
    return max(words // bucket_words, 1).bit_length()


def _counter(bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                words, places, pairs = _read(row)
                pairs, times = np.unique(pairs, return_counts=True)
                keys, n = np.concatenate([words, pairs]), np.concatenate([np.bincount(places), times])
                held = n if row.column("deleted")[0].as_py() else np.zeros_like(n)
                yield packed(_bucket(keys, bits), {"keys": keys, "n": n, "held": held})

    return count


def _add_up(rows: pa.Table) -> pa.Table:
    """Counts of a bucket, in the order of their keys."""
    keys = unpacked(rows, "keys", np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    starts = _starts(keys)
    columns = {name: np.add.reduceat(unpacked(rows, name, np.int64)[order], starts) for name in ("n", "held")}
    bucket = np.full(len(starts), rows.column("bucket")[0].as_py())
    return pa.Table.from_batches([packed(bucket, {"keys": keys[starts], **columns})])


def _dealer(bits: int):
    """Stored counts dealt to smaller buckets."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                keys = unpacked(row, "keys", np.uint64)
                yield packed(_bucket(keys, bits), {"keys": keys, "n": unpacked(row, "n", np.int64), "held": unpacked(row, "held", np.int64)})

    return deal


def _asker(bits: int, half: int):
    """The distinct keys of every slice in the lower or upper half of all keys."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                words, _, pairs = _read(row)
                keys = np.concatenate([words[_bucket(words, 1) == half], _distinct(pairs[_bucket(pairs, 1) == half])])
                asked = packed(_bucket(keys, bits), {"keys": keys})
                yield asked.append_column("slice", pa.array([row.column("slice")[0].as_py()] * asked.num_rows, pa.int64()))

    return ask


def _answer(asked: pa.Table, counts: pa.Table) -> pa.Table:
    """The counts each slice asked for, in the order of its keys; 0 for what was never counted."""
    known = unpacked(counts, "keys", np.uint64)
    found = {name: np.append(unpacked(counts, name, np.int64), 0) for name in ("n", "held")}
    rows = {"slice": [], "bucket": [], "n": [], "held": []}
    for k in range(asked.num_rows):
        row = asked.slice(k, 1)
        keys = unpacked(row, "keys", np.uint64)
        place = np.searchsorted(known, keys)
        place[np.append(known, _END)[place] != keys] = len(known)
        rows["slice"].append(row.column("slice")[0].as_py())
        rows["bucket"].append(row.column("bucket")[0].as_py())
        for name, values in found.items():
            rows[name].append(_bytes(values[place])[0].as_py())
    return pa.table(rows, pa.schema([("slice", pa.int64()), ("bucket", pa.int64()), ("n", pa.binary()), ("held", pa.binary())]))


class _Counted(NamedTuple):
    """Counts for every word of a slice: its own, those of the word before, and those of the pair."""

    word: np.ndarray
    before: np.ndarray
    pair: np.ndarray


def _counted(row: pa.Table, answers: pa.Table, bits: int, column: str) -> _Counted:
    words, places, pairs = _read(row)
    pairs, pair_places = np.unique(pairs, return_inverse=True)
    # The order in which the slice asked: by bucket, and in each bucket words first.
    order = np.argsort(_bucket(np.concatenate([words, pairs]), bits), kind="stable")
    n = np.empty(len(order), np.int64)
    n[order] = unpacked(answers.sort_by("bucket"), column, np.int64)
    word = n[: len(words)][places]
    return _Counted(word, np.roll(word, 1), n[len(words) :][pair_places])


def _with_counts(coded: DataFrame, model: WordModel, bits: int, store: Store, *columns: str):
    """Each slice grouped with the counts (``columns``) of all its words and pairs.

    They are looked up in two turns, each of which frees its shuffle files."""
    answers = []
    for half in (0, 1):
        asked = coded.mapInArrow(_asker(bits, half), "bucket long, keys binary, slice long").groupBy("bucket")
        counts = model.counts.where(F.shiftright("bucket", model.bits - 1) == half)
        if bits > model.bits:
            counts = counts.mapInArrow(_dealer(bits), counts.schema)
        found = asked.cogroup(counts.groupBy("bucket")).applyInArrow(_answer, "slice long, bucket long, n binary, held binary")
        answers.append(store(found.select("slice", "bucket", *columns), "counts-of-slices"))
    return coded.groupBy("slice").cogroup(answers[0].union(answers[1]).groupBy("slice"))


def mixture_weight(ratio: np.ndarray, held: np.ndarray, missed: float = 0.0, rounds: int = 200) -> float:
    """The weight w that makes held-out events likeliest, by expectation-maximisation.

    An event was seen ``held`` times; under the first of two mixed estimates it is
    ``ratio`` times as probable as under the second.  ``missed`` events are impossible
    under the first."""
    everything, weight = held.sum() + missed, 0.5
    for _ in range(rounds if everything else 0):
        weight = float((held * weight * ratio / (weight * ratio + 1 - weight)).sum() / everything)
    return weight if everything else 0.0


def frequency_bucket(n: np.ndarray) -> np.ndarray:
    """Contexts of about the same frequency share a weight: one bucket for each doubling."""
    return np.log2(np.maximum(n, 1)).astype(np.int64)


def _levels(values: np.ndarray) -> np.ndarray:
    """Numbers that agree to one percent share a level, so sums per level are few; -1e6 stands for 0."""
    return np.where(values > 0, np.round(np.log(np.maximum(values, 1e-300)) * 100), -1e6).astype(np.int64)


def _level_values(levels: np.ndarray) -> np.ndarray:
    return np.where(levels > -1e6, np.exp(levels / 100), 0.0)


def _word_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            words = unpacked(row, "keys", np.uint64) & _PAIR == 0
            n, held = unpacked(row, "n", np.int64)[words], unpacked(row, "held", np.int64)[words]
            level, place = np.unique(_levels(n - held), return_inverse=True)
            sums = [np.bincount(place, values, len(level)).astype(np.int64) for values in (np.ones(len(n)), n, held)]
            yield pa.RecordBatch.from_arrays([pa.array(level), *map(pa.array, sums)], ["level", "words", "n", "held"])


def _pair_levels(model: WordModel, bits: int):
    """How much likelier the word before makes each word of the deleted texts."""
    total, distinct, weight = model.total, model.distinct, model.word_weight

    def levels(row: pa.Table, answers: pa.Table) -> pa.Table:
        n, held = _counted(row, answers, bits, "n"), _counted(row, answers, bits, "held")
        pair, before = n.pair - held.pair, n.before - held.before
        # What was never seen before another word says nothing about words that were.
        seen = before > 0
        alone = weight * n.word / max(total, 1) + (1 - weight) / (distinct + 1)
        level = _levels(pair[seen] / before[seen] / alone[seen])
        found, times = np.unique(level * 64 + frequency_bucket(before[seen]), return_counts=True)
        return pa.table({"context": found % 64, "level": found // 64, "held": times})

    return levels


def fit_words(docs: DataFrame, slice_bytes: int = SLICE_BYTES, bucket_words: int = BUCKET_WORDS) -> WordModel:
    """A model of all ``docs`` (``doc_id``, ``text``), with an estimate for every pair of
    neighbours in them.

    ``slice_bytes`` and ``bucket_words`` bound what a task holds at once; the model is the
    same for all values.
    """
    deleted = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(" deleted"))) % 10 == 0
    learned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(deleted, F.lit(False)).alias("deleted"))
    with passing_tables(docs.sparkSession) as store:
        coded = _coded(learned, slice_bytes, store)
        bits, schema = _bucket_bits(coded, bucket_words), "bucket long, keys binary, n binary, held binary"
        counts = stored(coded.mapInArrow(_counter(bits), schema).groupBy("bucket").applyInArrow(_add_up, schema), "word-counts")
        model = WordModel(counts, bits, slice_bytes, bucket_words)

        sums = [F.sum(name).alias(name) for name in ("words", "n", "held")]
        levels = counts.mapInArrow(_word_levels, "level long, words long, n long, held long").groupBy("level").agg(*sums).toPandas()
        model.total, model.distinct = int(levels["n"].sum()), int(levels["words"].sum())
        ratio = _level_values(levels["level"].to_numpy()) * (model.distinct + 1) / max(model.total - levels["held"].sum(), 1)
        model.word_weight = mixture_weight(ratio, levels["held"].to_numpy(float))

        slices = _with_counts(coded.where("deleted"), model, bits, store, "n", "held")
        held_out = slices.applyInArrow(_pair_levels(model, bits), "context long, level long, held long")
        events = held_out.groupBy("context", "level").agg(F.sum("held").alias("held")).toPandas()
    for context, here in events.groupby("context"):
        # Some weight stays with the word alone, or unseen pairs would be impossible.
        weight = mixture_weight(_level_values(here["level"].to_numpy()), here["held"].to_numpy(float))
        # More frequent contexts without events of their own share this weight.
        model.context_weight[context:] = min(weight, 0.999)
    return model


def _scorer(model: WordModel, bits: int):
    total, distinct, word_weight, weights = model.total, model.distinct, model.word_weight, model.context_weight

    def score(row: pa.Table, answers: pa.Table) -> pa.Table:
        n = _counted(row, answers, bits, "n")
        alone = word_weight * n.word / max(total, 1) + (1 - word_weight) / (distinct + 1)
        weight = np.where(n.before > 0, weights[frequency_bucket(n.before)], 0.0)
        value = np.log10(weight * n.pair / np.maximum(n.before, 1) + (1 - weight) * alone)
        sizes = row.column("sizes").combine_chunks().flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        return pa.table({
            "doc_id": row.column("doc_ids").combine_chunks().flatten(),
            "n_tokens": sizes,
            "n_known": np.add.reduceat((n.word > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10((n.word + 1) / (total + distinct + 1)), starts),
            "score": np.add.reduceat(value, starts),
        })

    return score


def score_texts(docs: DataFrame, model: WordModel) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``n_tokens`` (words and the end),
    ``n_known`` (those the model has counted), ``train_tokens``, ``base_score`` by add-one
    estimates, and ``score``, the log10 probability of the text.

    Null and empty texts consist of the end alone.  Repeated rows are scored each by
    itself.  Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit(False).alias("deleted"))
    with passing_tables(docs.sparkSession) as store:
        coded = _coded(texts, model.slice_bytes, store)
        # Buckets of up to twice the size spare dealing the counts anew.
        bits = max(model.bits, _bucket_bits(coded, 2 * model.bucket_words))
        slices = _with_counts(coded, model, bits, store, "n")
        schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
        scores = stored(slices.applyInArrow(_scorer(model, bits), schema), "text-scores")
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of ``folder``; one fold in seven is held out from learning."""
    docs, held_out = read_table(spark, folder, "documents"), fold(F.col("doc_id"), 7) == 2
    scores = score_texts(docs, fit_words(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
