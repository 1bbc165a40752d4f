"""Pack tokenised documents into fixed-length training sequences without padding.

All documents form one long token stream.  A first pass tokenises them and
writes, per input partition, each document's place among the partition's
tokens; prefix sums over the partition totals turn it into a global place.  A
second pass cuts every document where a sequence ends.  Only the last sequence
of the corpus is shorter than the others.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.llm.texts import LOWER_ASCII, WHITE, SpanHasher, bound_batches, releasing, text_blocks, word_spans
from ticketlake.sources.tables import read_table, work_path

SEQUENCE_TOKENS = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

# Encodings of distinct runs are kept up to about this many, at some 35 bytes each, then forgotten.
CACHED_RUNS = 1_000_000

# What a byte belongs to.  Latin letters of two bytes are found by their second one, after the first.
SPACE, LETTER, MARK, DIGIT, OTHER = range(5)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[33:127] = MARK
KINDS[ord("'")] = OTHER
KINDS[48:58] = DIGIT
KINDS[65:91] = KINDS[97:123] = LETTER
KINDS[WHITE] = SPACE
LATIN_FIRST = 0xC3
LATIN_SECOND = np.zeros(256, bool)
LATIN_SECOND[0x80:0xC0] = True
LATIN_SECOND[[0x97, 0xB7]] = False

# A run that can be encoded among others, with spaces between them.
PLAIN_RUN = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+|[!-&(-/:-@[-`{-~]+|[0-9]")


def split_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A block of texts in small letters, and where its runs begin; the last entry is the end of the block.

    A run has only Latin letters, only ASCII punctuation, only white space, or
    is one digit.  A word with an apostrophe or any other character is one run
    and stays as it is.
    """
    kinds, small = KINDS[data], LOWER_ASCII[data]
    second = np.flatnonzero(data == LATIN_FIRST) + 1
    second = second[LATIN_SECOND[data[second]]]
    kinds[second] = kinds[second - 1] = LETTER
    small[second[data[second] < 0x9F]] += 32
    begins = np.ones(len(data) + 1, bool)
    begins[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
    begins[bounds] = True
    other = kinds == OTHER
    if other.any():
        starts, ends, _ = word_spans(data, bounds)
        mixed = np.logical_or.reduceat(other, starts)
        edges = np.zeros(len(data) + 1, np.int8)
        edges[starts[mixed]] += 1
        edges[ends[mixed]] -= 1
        within = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
        small[within] = data[within]
        begins[:-1][within] = False
        begins[starts[mixed]] = True
    return small, np.flatnonzero(begins)


class WordEncoder:
    """Token ids of texts, each distinct run of characters encoded once.

    Runs are told apart by 64-bit hashes, so that their encodings take little
    memory and can stay for later tasks.

    Holds for tokenizers that split at white space, lower-case letters, take a
    run of letters or of punctuation and each digit as one unit and mark its end
    with ``</w>``.  Other words go to the tokenizer as they are, and so does a
    whole text that spells out a special token.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._ends = np.zeros(self.largest_id + 1, bool)
        self._ends[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        """Drop the encodings of runs."""
        self._hashes = np.zeros(0, np.uint64)  # ascending
        self._places = np.zeros(0, np.int32)  # of each hash in the cuts
        self._ids = np.zeros(0, "<u4")
        self._cuts = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; none for NULL."""
        texts = pa.array(texts, pa.string()) if isinstance(texts, list) else texts
        special = np.zeros(len(texts), bool)
        for token in self._special:
            special |= pc.match_substring(texts, token).fill_null(False).to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(special), None, texts) if special.any() else texts
        found = [ids for _, _, data, bounds in text_blocks(plain) for ids in self._encode_block(data, bounds)]
        for row in np.flatnonzero(special).tolist():
            found[row] = self._ask([texts[row].as_py()])[0].tobytes()
        return found

    def _ask(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, "<u4") for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_block(self, data: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        if not len(data):
            return [b""] * (len(bounds) - 1)
        small, begins = split_runs(data, bounds)
        runs = pa.array(SpanHasher(small).spans(begins[:-1], begins[1:])).dictionary_encode()
        if len(self._hashes) > CACHED_RUNS:
            self.forget()
        distinct, which = runs.dictionary.to_numpy(), runs.indices.to_numpy()
        new = ~np.isin(distinct, self._hashes, assume_unique=True)
        if new.any():
            example = np.zeros(len(distinct), np.int64)
            example[which] = np.arange(len(which))
            text, example = small.tobytes(), example[new]
            spans = zip(begins[example].tolist(), begins[example + 1].tolist(), strict=True)
            self._learn(distinct[new], [text[a:b].decode() for a, b in spans])
        run = self._places[np.searchsorted(self._hashes, distinct)][which]
        first, sizes = self._cuts[run], self._cuts[run + 1] - self._cuts[run]
        ends = np.append(0, np.cumsum(sizes))
        ids = self._ids[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        cuts = (ends[np.searchsorted(begins, bounds)] * 4).tolist()
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def _learn(self, hashes: np.ndarray, runs: list[str]) -> None:
        plain = np.array([PLAIN_RUN.fullmatch(run) is not None for run in runs])
        order = np.append(np.flatnonzero(plain), np.flatnonzero(~plain))
        runs, count = [runs[k] for k in order.tolist()], int(plain.sum())
        ids, sizes = [self._ids], []
        for first in range(0, count, 2_000):
            some = runs[first : min(first + 2_000, count)]
            found = self._ask([" ".join(some)])[0]
            ends = np.flatnonzero(self._ends[found]) + 1
            if len(ends) != len(some):
                raise ValueError("the tokenizer does not mark the end of each word")
            ids.append(found)
            sizes.append(np.diff(ends, prepend=0))
        others = self._ask(runs[count:])
        sizes.append(np.array([len(x) for x in others], np.int64))
        places = np.arange(len(self._hashes), len(self._hashes) + len(runs), dtype=np.int32)
        hashes = np.append(self._hashes, hashes[order])
        ascending = np.argsort(hashes, kind="stable")
        self._hashes, self._places = hashes[ascending], np.append(self._places, places)[ascending]
        self._ids = np.concatenate([*ids, *others])
        self._cuts = np.append(self._cuts, self._cuts[-1] + np.cumsum(np.concatenate(sizes)))


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept by each Python worker for its later tasks."""
    return WordEncoder(path)


def tokenize(documents: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document, with its place in its input partition.

    Returns ``part``, ``place`` (tokens of the partition before it), ``doc_id``,
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).  A NULL or empty text has the end id alone.
    """

    @releasing
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = word_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first, stop, _, _ in text_blocks(batch.column("text")):
                some = batch.slice(first, stop - first)
                ids = [x + end for x in encoder.encode(some.column("text"))]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                places = place + np.cumsum(sizes) - sizes
                place += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), part)), pa.array(places), some.column("doc_id"), pa.array(sizes), pa.array(ids, pa.binary())],
                    ["part", "place", "doc_id", "n_tokens", "ids"],
                )

    bound_batches(documents.sparkSession)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"part long, place long, doc_id {id_type}, n_tokens long, ids binary")


def pack(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Cut the token stream of all documents into sequences of ``sequence_tokens``.

    Returns one row per piece of a document: ``doc_id``, ``start`` (the
    document's tokens before the piece), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (place in the sequence) and ``ids``
    (little-endian unsigned 32-bit).  Repeated rows are packed as often as they
    occur; an empty table gives no piece; other columns are left out.
    """
    path = work_path(documents.sparkSession, "tokens")
    tokenize(documents, tokenizer_path, end_id).write.option("compression", "zstd").parquet(path)
    return cut(documents.sparkSession.read.parquet(path), sequence_tokens)


def cut(tokens: DataFrame, sequence_tokens: int) -> DataFrame:
    """Pieces of tokenised documents; see :func:`pack`.

    The partition totals are broadcast: one row per input partition.
    """
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select("part", F.coalesce(before, F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").select((F.col("base") + F.col("place")).alias("place"), "doc_id", "n_tokens", "ids")

    @releasing
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                some = batch.slice(first, 256)
                place, size = (some.column(k).to_numpy() for k in ("place", "n_tokens"))
                sequence = place // sequence_tokens
                count = (place + size - 1) // sequence_tokens - sequence + 1
                row = np.repeat(np.arange(len(count)), count)
                sequence = sequence[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                begin = np.maximum(sequence * sequence_tokens, place[row])
                end = np.minimum((sequence + 1) * sequence_tokens, (place + size)[row])
                start = begin - place[row]
                ids = [np.frombuffer(x, "<u4") for x in some.column("ids").to_pylist()]
                cuts = [ids[r][a : a + n].tobytes() for r, a, n in zip(row.tolist(), start.tolist(), (end - begin).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id").take(pa.array(row)), *map(pa.array, (start, end - begin, size[row], sequence, begin - sequence * sequence_tokens)), pa.array(cuts, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(pieces, f"doc_id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences, with the CRC-32 of each piece's ids."""
    documents = read_table(spark, data_dir, "documents")
    return pack(documents, tokenizer_file(TOKENIZER_FILE)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
