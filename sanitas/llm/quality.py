"""Quality classifier by attention-based multiple-instance learning.

A document is a bag of passages.  Every passage is encoded, a gated attention
weighs the passages, and the weighted sum of the encodings is scored.  Only
document labels are needed: the attention learns which passages decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sanitas.llm.sampling import bounded_sample, fold
from sanitas.llm.segments import segments, text_slices
from sanitas.llm.tables import read_table

PASSAGE_WORDS = 80
EXAMPLES_PER_LABEL = 2_000
PASSAGES_PER_EXAMPLE = 48
THRESHOLD = 0.7
_HIDDEN, _GATE = 16, 8

# Byte classes: lower-case letter, upper-case letter, digit, other white space and control,
# newline, non-ASCII, and each ASCII sign by itself.
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASSES = 6 + len(_SIGNS)
_CLASS_OF = np.full(256, 5, np.int64)
_CLASS_OF[:128] = 3
_CLASS_OF[97:123], _CLASS_OF[65:91], _CLASS_OF[48:58], _CLASS_OF[10] = 0, 1, 2, 4
_CLASS_OF[_SIGNS] = np.arange(6, _CLASSES)
FEATURES = _CLASSES + 4


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of ``PASSAGE_WORDS`` words, and where each text's begin
    (with the end as last value).  A text without words is one passage of zeros."""
    words = segments(texts)
    sizes = np.diff(words.rows)
    counts = np.maximum(-(-sizes // PASSAGE_WORDS), 1)
    begins = np.concatenate([[0], np.cumsum(counts)])
    features = np.zeros((begins[-1], FEATURES), np.float32)
    if not len(words.hashes):
        return features, begins
    row = np.repeat(np.arange(len(sizes)), sizes)
    passage = begins[row] + (np.arange(len(row)) - words.rows[row]) // PASSAGE_WORDS
    first = np.flatnonzero(np.diff(passage, prepend=-1))
    owner = passage[first]
    spans = np.diff(np.append(words.starts[first], len(words.data)))
    cells = np.repeat(np.arange(len(first)) * _CLASSES, spans) + _CLASS_OF[words.data[words.starts[0] :]]
    shares = np.bincount(cells, minlength=len(first) * _CLASSES).reshape(-1, _CLASSES) / spans[:, None]
    features[owner, :_CLASSES] = np.sqrt(shares)
    amount = np.bincount(passage, minlength=begins[-1])[owner]
    keys = np.sort((passage.astype(np.uint64) << np.uint64(40)) | (words.hashes >> np.uint64(24)))
    fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
    distinct = np.bincount((keys[fresh] >> np.uint64(40)).astype(np.int64), minlength=begins[-1])[owner]
    again = np.concatenate([[False], (words.hashes[1:] == words.hashes[:-1]) & (passage[1:] == passage[:-1])])
    features[owner, _CLASSES] = distinct / amount
    features[owner, _CLASSES + 1] = np.bincount(passage, again, minlength=begins[-1])[owner] / amount
    features[owner, _CLASSES + 2] = np.log1p(spans / amount) / 3
    features[owner, _CLASSES + 3] = amount / PASSAGE_WORDS
    return features, begins


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention and scorer over bags of passage features."""

    def __init__(self, weights: dict[str, np.ndarray], center: np.ndarray, spread: np.ndarray):
        self.weights, self.center, self.spread = weights, center, spread

    def _forward(self, features: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        inputs = np.clip((features - self.center) / self.spread, -8, 8)
        encoded = np.tanh(inputs @ w["encode"] + w["encode_bias"])
        tone, gate = np.tanh(encoded @ w["tone"]), _sigmoid(encoded @ w["gate"])
        force = (tone * gate) @ w["attend"]
        bag = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        force = np.exp(force - np.maximum.reduceat(force, begins[:-1])[bag])
        attention = force / np.add.reduceat(force, begins[:-1])[bag]
        summary = np.add.reduceat(attention[:, None] * encoded, begins[:-1])
        score = _sigmoid(summary @ w["score"] + w["score_bias"])
        return inputs, encoded, tone, gate, attention, bag, summary, score

    def scores(self, features: np.ndarray, begins: np.ndarray) -> np.ndarray:
        return self._forward(features, begins)[-1]

    def gradients(self, features: np.ndarray, begins: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        inputs, encoded, tone, gate, attention, bag, summary, score = self._forward(features, begins)
        error = (score - labels) * importance
        to_summary = (error[:, None] * w["score"])[bag]
        pull = (encoded * to_summary).sum(axis=1)
        to_force = attention * (pull - np.add.reduceat(attention * pull, begins[:-1])[bag])
        to_tone = to_force[:, None] * w["attend"] * gate * (1 - tone**2)
        to_gate = to_force[:, None] * w["attend"] * tone * gate * (1 - gate)
        to_encoded = attention[:, None] * to_summary + to_tone @ w["tone"].T + to_gate @ w["gate"].T
        to_inputs = to_encoded * (1 - encoded**2)
        return {
            "encode": inputs.T @ to_inputs, "encode_bias": to_inputs.sum(axis=0), "tone": encoded.T @ to_tone,
            "gate": encoded.T @ to_gate, "attend": (tone * gate).T @ to_force, "score": summary.T @ error,
            "score_bias": error.sum(keepdims=True),
        }


def train(features: np.ndarray, begins: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.02) -> AttentionModel:
    """A model fitted by full-batch Adam, both labels weighing the same."""
    draw = np.random.default_rng(3)
    shapes = {"encode": (FEATURES, _HIDDEN), "encode_bias": (_HIDDEN,), "tone": (_HIDDEN, _GATE), "gate": (_HIDDEN, _GATE),
              "attend": (_GATE,), "score": (_HIDDEN,), "score_bias": (1,)}
    weights = {name: draw.normal(0, shape[0] ** -0.5, shape).astype(np.float32) for name, shape in shapes.items()}
    model = AttentionModel(weights, features.mean(axis=0), features.std(axis=0) + 0.02)
    share = np.bincount(labels.astype(int), minlength=2)
    importance = 0.5 / np.maximum(share, 1)[labels.astype(int)]
    mean = {name: np.zeros_like(value) for name, value in weights.items()}
    square = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        for name, slope in model.gradients(features, begins, labels, importance).items():
            slope = slope + 1e-4 * weights[name]
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope**2
            change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
            weights[name] = (weights[name] - rate * change).astype(np.float32)
    return model


def _example_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch):
            features, begins = passages(rows.column("text"))
            bags = []
            for start, end in zip(begins[:-1], begins[1:]):
                chosen = np.unique(np.linspace(start, end - 1, min(end - start, PASSAGES_PER_EXAMPLE)).astype(int))
                bags.append(features[chosen].tobytes())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), rows.column("quality").cast(pa.int32()), pa.array(bags, pa.binary())],
                ["doc_id", "quality", "bag"],
            )


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = EXAMPLES_PER_LABEL) -> AttentionModel | None:
    """A model of ``labels`` (``doc_id``, ``quality`` 0 or 1) over the texts of ``docs``.

    Learns from about ``per_label`` documents of each label at most, and from
    ``PASSAGES_PER_EXAMPLE`` evenly spread passages of a longer one.  None where
    either label is missing.
    """
    known = bounded_sample(labels.select("doc_id", "quality").where("quality in (0, 1)"), "quality", per_label)
    examples = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "text", "quality")
    bags = examples.mapInArrow(_example_bags, "doc_id long, quality int, bag binary").toPandas().sort_values("doc_id")
    if bags["quality"].nunique() < 2:
        return None
    parts = [np.frombuffer(bag, np.float32).reshape(-1, FEATURES) for bag in bags["bag"]]
    begins = np.concatenate([[0], np.cumsum([len(part) for part in parts])])
    return train(np.concatenate(parts), begins, bags["quality"].to_numpy(np.float32))


def quality_score(text: Column, model: AttentionModel | None) -> Column:
    """Score of each text, 0 to 1.  Null, empty and blank texts are scored as one
    empty passage.  Without a model every score is 1, so that nothing is rejected."""

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts], ["text"])
        scores = [model.scores(*passages(part.column("text"))) for part in text_slices(rows)]
        return pa.array(np.concatenate(scores or [np.empty(0)]).astype(np.float64))

    return score(text) if model else F.lit(1.0)


def keep_quality(docs: DataFrame, model: AttentionModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more; all columns pass unchanged."""
    return docs.where(quality_score(F.col("text"), model) >= threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of ``folder``; one fold in four is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
