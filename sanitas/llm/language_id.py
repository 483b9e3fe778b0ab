"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter triple is the product of
its letters' vectors, each rotated by its place; a text is the sum of its
triples; a language is the sum of its texts' signs.  A document gets the language
with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.sampling import bounded_sample, fold
from sanitas.llm.segments import mix64, text_slices
from sanitas.llm.tables import read_table

DIMENSIONS = 1024
EXAMPLES_PER_LANGUAGE = 2_000
UNDETERMINED = "und"
_POINTS = 0x110000
_PART = 1 << 20
_CELLS = 1 << 23


@cache
def _symbol_table() -> np.ndarray:
    """Symbol of each code point: 0 for what is no letter, else its lower-case code point."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(_POINTS))], np.int32)


def _letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The random vector of each letter, the same in every process."""
    cells = letters.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(DIMENSIONS, dtype=np.uint64)
    return (mix64(cells, 61) >> np.uint64(63)).astype(np.float32) * 2 - 1


def _triple_vectors(codes: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    size = len(alphabet)
    used, places = np.unique(np.stack([codes // size**2, codes // size % size, codes % size]), return_inverse=True)
    letters, (first, middle, last) = _letter_vectors(alphabet[used]), places.reshape(3, -1)
    return np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[middle] * letters[last]


def _triples(texts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Numbers of the triples around each letter of the texts but the outermost characters,
    the code of each number, and the letters that codes are made of.  All non-letters read alike."""
    seen = np.zeros(_POINTS, bool)
    for symbols in texts:
        seen[symbols] = True
    alphabet = np.flatnonzero(seen)
    size, rank, codes = len(alphabet), np.zeros(_POINTS, np.int64), []
    rank[alphabet] = np.arange(size)
    for symbols in texts:
        places = rank[symbols]
        codes.append(((places[:-2] * size + places[1:-1]) * size + places[2:])[symbols[1:-1] > 0])
    if size**3 > 2 * _CELLS:
        known = np.unique(np.concatenate(codes))
        return [np.searchsorted(known, part) for part in codes], known, alphabet
    held = np.zeros(size**3, bool)
    for part in codes:
        held[part] = True
    known, numbers = np.flatnonzero(held), np.zeros(size**3, np.int32)
    numbers[known] = np.arange(len(known))
    return [numbers[part] for part in codes], known, alphabet


def bundles(texts: list[str | None]) -> np.ndarray:
    """The summed triple vectors of each text, one row per text; zeros without letters."""
    result = np.zeros((len(texts), DIMENSIONS), np.float32)
    owners, parts = [], []
    for number, text in enumerate(texts):
        padded = f" {text or ''} "
        for start in range(0, len(padded) - 2, _PART):
            points = np.frombuffer(padded[start : start + _PART + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
            parts.append(_symbol_table()[points])
            owners.append(number)
    if not parts:
        return result
    triples, known, alphabet = _triples(parts)
    rows = max(1, _CELLS // max(len(known), 1))
    for first in range(0, len(triples), rows):
        counts = np.stack([np.bincount(part, minlength=len(known)) for part in triples[first : first + rows]])
        counts = counts.astype(np.float32)
        for begin in range(0, len(known), 8192):
            part = counts[:, begin : begin + 8192] @ _triple_vectors(known[begin : begin + 8192], alphabet)
            np.add.at(result, owners[first : first + rows], part)
    return result


def _signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch, limit=_PART):
            signs = np.sign(bundles(rows.column("text").to_pylist())).astype(np.int64)
            languages = rows.column("lang").to_pylist()
            names = sorted(set(languages))
            sums = [signs[[language == name for language in languages]].sum(axis=0) for name in names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array([s.tolist() for s in sums], pa.list_(pa.int64()))], ["lang", "sums"]
            )


def language_prototypes(examples: DataFrame, per_language: int = EXAMPLES_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Unit vector of each ``lang`` of ``examples`` (``doc_id``, ``text``, ``lang``), from
    about ``per_language`` texts of each at most.  Rows without text or language do not count."""
    chosen = bounded_sample(examples.where("lang is not null and text is not null").select("doc_id", "lang"), "lang", per_language)
    texts = examples.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "lang")
    signs = texts.mapInArrow(_signs, "lang string, sums array<long>")
    summed = signs.select("lang", F.posexplode("sums").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
    vectors = summed.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("cells")).select("lang", "cells.value")
    rows = {row["lang"]: np.array(row["value"], np.float32) for row in vectors.collect()}
    return {name: rows[name] / np.linalg.norm(rows[name]) for name in sorted(rows) if rows[name].any()}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 where negative) of every row of ``docs``.

    Texts that are null or hold no letter are ``und`` with score 0, and so is every
    text where ``prototypes`` is empty.  The whole text counts; of equal scores the
    first language by name wins.  Other columns are ignored.
    """
    names = [*prototypes]
    matrix = np.stack([prototypes[name] for name in names]) if names else np.zeros((1, DIMENSIONS), np.float32)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, limit=_PART):
                vectors = bundles(rows.column("text").to_pylist())
                sizes = np.linalg.norm(vectors, axis=1)
                cosines = vectors @ matrix.T / np.maximum(sizes, 1)[:, None]
                known = (sizes > 0) & bool(names)
                found = [names[k] if ok else UNDETERMINED for k, ok in zip(cosines.argmax(axis=1), known)]
                scores = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), pa.array(found, pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of ``folder``; one fold in three is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    found = identify_languages(docs, language_prototypes(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
