"""Quality scores by a vote of the most similar labelled documents.

A text becomes a histogram of its character patterns: what its words are made
of and how letters, digits, punctuation and white space follow each other.
Latent semantic analysis of a bounded labelled sample turns histograms into
short vectors.  The labelled vectors go to every task, and each document is
compared with all of them in blocks of exact cosine products; its nearest
neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.language import bounded_sample, id_remainder, subwords
from ticketlake.llm.texts import text_blocks
from ticketlake.sources.tables import read_table

# Labelled documents that vote, at most.
LABELLED_ROWS = 4_000
NEIGHBOURS = 15
DIMENSIONS = 48

# Half of the features are subwords, half are patterns of character kinds.
HALF = 1 << 11
FEATURES = 2 * HALF
BLOCK_ROWS = 256

# Letters stand for their case, digits for each other, any other ASCII character for itself.
_KINDS = np.arange(256, dtype=np.uint8)
_KINDS[97:123] = 97
_KINDS[65:91] = 65
_KINDS[48:58] = 48
_KINDS[128:] = 97


@dataclass(frozen=True)
class NeighbourModel:
    """Projection to latent dimensions, and the unit vectors and labels of the labelled documents."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, histograms: np.ndarray) -> np.ndarray:
        return unit_rows((histograms - self.mean) @ self.axes)

    def score(self, histograms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(histograms), 0.5)
        products = self.embed(histograms) @ self.vectors.T
        near = min(NEIGHBOURS, len(self.labels))
        best = np.argpartition(products, len(self.labels) - near, axis=1)[:, -near:]
        weights = np.maximum(np.take_along_axis(products, best, 1), 1e-6)
        return (weights * self.labels[best]).sum(1) / weights.sum(1)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def histograms(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Feature vector of every text of a block: damped counts, each half of length 1."""
    count = len(bounds) - 1
    rows, buckets = subwords(data, bounds)
    words = np.bincount(rows * HALF + buckets % HALF, minlength=count * HALF)
    kinds = _KINDS[data]
    row = np.repeat(np.arange(count), np.diff(bounds))
    turns = np.ones(len(kinds), bool)  # runs of letters or digits count once
    turns[1:] = (kinds[1:] != kinds[:-1]) | (row[1:] != row[:-1])
    kinds, row = kinds[turns].astype(np.uint32), row[turns]
    codes = (kinds[:-2] | kinds[1:-1] << np.uint32(8) | kinds[2:] << np.uint32(16)) * np.uint32(2654435761) >> np.uint32(21)
    inside = row[2:] == row[:-2]
    patterns = np.bincount(row[:-2][inside] * HALF + codes[inside], minlength=count * HALF)
    halves = [unit_rows(np.sqrt(part.reshape(count, HALF).astype(np.float32))) for part in (words, patterns)]
    return np.concatenate(halves, 1)


def histogram_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of rows with the feature vectors of their texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            some = batch.slice(start, BLOCK_ROWS)
            for first, end, data, bounds in text_blocks(some.column("text")):
                yield some.slice(first, end - first), histograms(data, bounds)


def fit_neighbours(labelled: DataFrame, rows: int = LABELLED_ROWS, seed: int = 0) -> NeighbourModel:
    """Learn from ``doc_id``, ``text`` and ``quality`` of at most ``rows`` labelled documents.

    Documents without a label are left out; NULL texts count as empty.  With
    no labelled document every score is 0.5.
    """
    usable = labelled.where("quality IS NOT NULL").select("doc_id", "text", "quality")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, found in histogram_blocks(batches):
            packed = [row.astype("<f2").tobytes() for row in found]
            yield pa.RecordBatch.from_arrays([some.column("doc_id").cast(pa.string()), some.column("quality").cast(pa.float64()), pa.array(packed, pa.binary())], ["id", "quality", "features"])

    found = sorted(map(tuple, bounded_sample(usable, F.xxhash64("doc_id"), rows).mapInArrow(features, "id string, quality double, features binary").collect()))
    labels = np.array([row[1] for row in found], np.float32)
    inputs = np.array([np.frombuffer(row[2], "<f2") for row in found], np.float32).reshape(len(found), FEATURES)
    mean = inputs.mean(0) if len(found) else np.zeros(FEATURES, np.float32)
    inputs -= mean
    random = np.random.default_rng(seed)
    basis = random.normal(size=(FEATURES, min(DIMENSIONS, max(1, len(found))))).astype(np.float32)
    for _ in range(6):  # subspace iteration towards the leading right singular vectors
        basis, _ = np.linalg.qr(inputs.T @ (inputs @ basis))
    return NeighbourModel(mean, basis, unit_rows(inputs @ basis), labels)


def score_quality(documents: DataFrame, model: NeighbourModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document.

    NULL and empty texts are scored like any text without patterns.  Repeated
    rows are scored alike; other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, found in histogram_blocks(batches):
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(shared.value.score(found).astype(np.float64))], ["doc_id", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that has not seen one third of the ids."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality").where("quality IS NOT NULL")
    model = fit_neighbours(documents.select("doc_id", "text").where(id_remainder(3) != 1).join(labels, "doc_id"))
    scored = score_quality(documents, model)
    return scored.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
