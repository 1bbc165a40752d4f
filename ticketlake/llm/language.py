"""Language identification with averaged hashed subword embeddings.

A text's subwords are its runs of four lower-cased bytes within and around
words.  Each hashes to an embedding; their average goes through a linear
softmax layer.  Both layers are trained together by stochastic gradient
descent on a bounded sample of labelled documents.  Since everything before the
softmax is linear, the trained model is one small table of scores per subword
and language, and a text of any length is read once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.texts import releasing, text_blocks
from ticketlake.sources.tables import read_table

BUCKETS = 1 << 13
DIMENSIONS = 16

# Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 4_000

# Share of the right predictions for held-out rows that may be rejected.
REJECT_RIGHT = 0.01

# A text of fewer subwords says too little to doubt it: it is rejected only where its probability is hardly above
# that of a guess, under so many times as much.
SHORT_SUBWORDS = 60
REJECT_CHANCE = 1.2

UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """Score of every subword bucket for every language, and the score of each language by itself."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    reject_below: float = 0.5

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Likeliest language, its calibrated probability and whether it is rejected; ``und`` and 0 without a letter."""
        names, chances, rejected = [], [np.zeros(0)], [np.zeros(0, bool)]
        short_limit = min(self.reject_below, REJECT_CHANCE / max(1, len(self.languages)))
        for first, end, data, bounds in text_blocks(column):
            rows, buckets = subwords(data, bounds)
            count = np.maximum(np.bincount(rows, minlength=end - first), 1)
            logits = np.stack([np.bincount(rows, scores[buckets], end - first) / count for scores in self.scores], 1) + self.bias if self.languages else np.zeros((end - first, 1))
            chance = softmax(logits)
            known = has_letter(data, bounds) if self.languages else np.zeros(end - first, bool)
            names += [self.languages[k] if letter else UNKNOWN for k, letter in zip(chance.argmax(1).tolist(), known.tolist(), strict=True)]
            chances.append(np.where(known, chance.max(1), 0.0))
            rejected.append(~known | (chances[-1] < np.where(count < SHORT_SUBWORDS, short_limit, self.reject_below)))
        return names, np.concatenate(chances), np.concatenate(rejected)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def subwords(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every subword of a block of texts."""
    letters = _LETTERS[data]
    capitals = (data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[:-1] == 0xC3)  # capital letters of Latin-1
    letters[1:][capitals] += 32
    letters = np.append(np.insert(letters, bounds[:-1], 32), [32, 32, 32])  # a space before and after every text
    wide = letters.astype(np.uint32)
    lone = letters[2:-1] == 32  # a word of one letter counts with the spaces around it
    codes = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | np.where(lone, np.uint32(32), wide[3:]) << np.uint32(24)
    at = np.flatnonzero((letters[1:-2] != 32) & (~lone | (letters[:-3] == 32)))
    return np.searchsorted(bounds + np.arange(len(bounds)), at, "right") - 1, ((codes[at] * np.uint32(2654435761)) >> np.uint32(19)).astype(np.int64)


def has_letter(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, whether it holds a letter of any script."""
    plain = np.concatenate([[0], np.cumsum((data | 32) - 97 < 26)])
    found = plain[bounds[1:]] > plain[bounds[:-1]]
    for row in np.flatnonzero(~found):
        found[row] = any(map(str.isalpha, data[bounds[row] : bounds[row + 1]].tobytes().decode("utf-8", "ignore")))
    return found


def fit_language_model(labelled: DataFrame, rows: int = TRAINING_ROWS, seed: int = 0) -> LanguageModel:
    """Fit on at most ``rows`` labelled documents, picked by a hash of their ids.

    Rows without text or language are left out.  With none left, the model
    predicts ``und`` for every text.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sample = bounded_sample(usable, F.xxhash64("doc_id"), rows)

    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in text_blocks(batch.column("text")):
                row, bucket = subwords(data, bounds)
                keys, counts = np.unique(row * BUCKETS + bucket, return_counts=True)
                cuts = np.searchsorted(keys, np.arange(end - first + 1) * BUCKETS)
                parts = [(keys[a:b] % BUCKETS, counts[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(first, end - first), *(pa.array([part[k].astype("<u4").tobytes() for part in parts], pa.binary()) for k in (0, 1))],
                    ["lang", "buckets", "counts"],
                )

    found = sorted(tuple(row) for row in sample.mapInArrow(count, "lang string, buckets binary, counts binary").collect())
    languages = sorted({row[0] for row in found})
    inputs = np.zeros((len(found), BUCKETS), np.float32)
    for k, (_, buckets, counts) in enumerate(found):
        inputs[k, np.frombuffer(buckets, "<u4")] = np.frombuffer(counts, "<u4")
    inputs /= np.maximum(inputs.sum(1, keepdims=True), 1)
    targets = np.array([languages.index(row[0]) for row in found], np.int64)
    return _train(inputs, targets, languages, np.random.default_rng(seed))


def bounded_sample(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """The rows with the smallest keys, at most ``most``; only the keys are sorted."""
    last = rows.select(key.alias("key")).orderBy("key").limit(most).agg(F.max("key")).first()[0]
    return rows.where(key <= F.lit(last)).limit(most)


def _train(inputs: np.ndarray, targets: np.ndarray, languages: list[str], random: np.random.Generator, epochs: int = 12, batch: int = 32) -> LanguageModel:
    """Descend on four fifths of the rows; the rest sets the temperature that makes probabilities honest, and the limit for rejection."""
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0))
    order = random.permutation(len(targets))
    held, order = order[: len(order) // 5], order[len(order) // 5 :]
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for first in range(0, len(order), batch):
            some = order[first : first + batch]
            hidden = inputs[some] @ embeddings
            errors = softmax(hidden @ weights + bias)
            errors[np.arange(len(some)), targets[some]] -= 1
            errors /= len(some)
            slope = errors @ weights.T
            weights -= rate * hidden.T @ errors
            bias -= 0.1 * rate * errors.sum(0)
            embeddings -= 300 * rate * inputs[some].T @ slope
    logits = inputs[held] @ embeddings @ weights + bias

    def loss(temperature: float) -> float:
        return -np.log(softmax(logits / temperature)[np.arange(len(held)), targets[held]] + 1e-9).sum()

    temperature = min((0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0), key=loss)
    chances = softmax(logits / temperature)
    right = chances.max(1)[chances.argmax(1) == targets[held]]
    limit = min(0.5, float(np.quantile(right, REJECT_RIGHT))) if len(right) else 0.5
    return LanguageModel(languages, np.ascontiguousarray((embeddings @ weights).T / temperature, np.float64), bias / temperature, limit)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for every document.

    Texts that are NULL or hold no letter are ``und`` with score 0, and
    rejected.  Repeated rows are predicted alike; other columns are left out.
    """

    @releasing
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, chances, rejected = model.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(chances), pa.array(rejected)], ["doc_id", "lang_pred", "score", "rejected"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double, rejected boolean")


def keep_identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Documents whose language the model can tell, with all their columns.

    NULL texts and texts without a letter go; repeated rows stay or go together.
    """

    @releasing
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~model.predict(batch.column("text"))[2]))

    return documents.mapInArrow(keep, documents.schema)


def id_remainder(parts: int) -> Column:
    """Stable split of documents into ``parts`` folds by the CRC-32 of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def identify_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model that has not seen one fifth of the ids."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents.where(id_remainder(5) != 0))
    return identify_languages(documents, model).select("doc_id", (id_remainder(5) == 0).alias("held_out"), "lang_pred", "score", "rejected")
