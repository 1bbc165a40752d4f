"""Rule-based quality filter that runs its rules as a short-circuit cascade.

Basic counts are taken of every text, and texts that are too short or repeat
themselves fail at once.  The other rules look at the rest one after another,
each at the texts that all earlier rules passed.  Their order is found on a
sample: first the rule that rejects most per second it takes.  The order
changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.language import bounded_sample
from ticketlake.llm.texts import WHITE, SpanHasher, mix, text_blocks, window_hashes, windows_inside, word_spans
from ticketlake.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WORDS = 8

# Documents that rule costs are measured on, at most.
SAMPLE_ROWS = 2_000

SYMBOLS = "#*$%&|<>"

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True


class Texts:
    """A block of texts with the places of their words."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        self.data, self.bounds = data, bounds
        self.starts, self.ends, self.first_word = word_spans(data, bounds)
        self.n_words = np.diff(self.first_word)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, keep: np.ndarray) -> Texts:
        """The texts where ``keep`` holds."""
        sizes = np.diff(self.bounds)
        return Texts(self.data[np.repeat(keep, sizes)], np.concatenate([[0], np.cumsum(sizes[keep])]))

    def bytes_where(self, condition: np.ndarray) -> np.ndarray:
        """How many bytes of each text meet a condition given for every byte."""
        sums = np.concatenate([[0], np.cumsum(condition)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def words_where(self, condition: np.ndarray) -> np.ndarray:
        """How many words of each text hold a byte that meets a condition."""
        sums = np.concatenate([[0], np.cumsum(condition)])
        words = np.concatenate([[0], np.cumsum(sums[self.ends] > sums[self.starts])])
        return words[self.first_word[1:]] - words[self.first_word[:-1]]


def rows_with_repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of keys that occur again in their row: all their occurrences, and all but one of them."""
    keys = keys + mix(rows.astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    every = later.copy()
    every[order[:-1][same]] = True
    return every, later


def repeated_lines(texts: Texts, hasher: SpanHasher) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    if not len(texts.data):
        return np.zeros(len(texts), np.int64)
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.union1d(texts.bounds[:-1], breaks + 1)
    starts = starts[starts < len(texts.data)]
    ends = np.append(starts[1:], len(texts.data))
    ends = ends - (texts.data[ends - 1] == 10)
    filled = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends = starts[filled], ends[filled]
    rows = np.searchsorted(texts.bounds, starts, "right") - 1
    return np.bincount(rows[rows_with_repeats(hasher.spans(starts, ends), rows)[1]], minlength=len(texts))


def repeated_words(texts: Texts, hasher: SpanHasher, size: int = REPEAT_WORDS) -> np.ndarray:
    """Words of each text in windows of ``size`` words that it holds twice or more."""
    windows = window_hashes(hasher.spans(texts.starts, texts.ends), size)
    at = np.flatnonzero(windows_inside(texts.first_word, size)[: len(windows)])
    rows = np.searchsorted(texts.first_word, at, "right") - 1
    at = at[rows_with_repeats(windows[at], rows)[0]]
    change = np.zeros(len(texts.starts) + size + 1, np.int64)
    change[at] += 1
    change[at + size] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change) > 0)])
    return covered[texts.first_word[1:]] - covered[texts.first_word[:-1]]


def basic_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The counts that every text gets."""
    hasher = SpanHasher(texts.data)
    word_chars = ~WHITE[texts.data] & ((texts.data & 0xC0) != 0x80)  # the first byte of each code point
    return {
        "n_words": texts.n_words,
        "word_chars": texts.bytes_where(word_chars),
        "n_symbols": texts.bytes_where(_IS_SYMBOL[texts.data]),
        "n_dup_lines": repeated_lines(texts, hasher),
        "n_repeat_words": repeated_words(texts, hasher),
    }


def symbols_for_words(texts: Texts) -> np.ndarray:
    """A symbol for every ten words or more."""
    return texts.bytes_where(_IS_SYMBOL[texts.data]) * 10 > texts.n_words


def shouting(texts: Texts) -> np.ndarray:
    """More capital than small ASCII letters."""
    return texts.bytes_where((texts.data >= 65) & (texts.data <= 90)) > texts.bytes_where((texts.data >= 97) & (texts.data <= 122))


def words_without_letters(texts: Texts) -> np.ndarray:
    """A fifth of the words or more hold no letter."""
    letters = ((texts.data | 32) - 97 < 26) | (texts.data >= 0x80)
    return texts.words_where(letters) * 5 <= texts.n_words * 4


def odd_word_length(texts: Texts) -> np.ndarray:
    """Words of under 2 or over 15 characters on average."""
    chars = texts.bytes_where(((texts.data & 0xC0) != 0x80) & (texts.data > 32))
    return (chars < 2 * texts.n_words) | (chars > 15 * texts.n_words)


def stuttering(texts: Texts) -> np.ndarray:
    """A fifth of the words or more equal the word before."""
    words = SpanHasher(texts.data).spans(texts.starts, texts.ends)
    same = np.concatenate([[0], np.cumsum((words[1:] == words[:-1]) & windows_inside(texts.first_word, 2)[:-1]), [0]])
    same[-1] = same[-2]
    return 5 * (same[texts.first_word[1:]] - same[texts.first_word[:-1]]) >= texts.n_words


Rule = Callable[[Texts], np.ndarray]
RULES: tuple[Rule, ...] = (symbols_for_words, shouting, words_without_letters, odd_word_length, stuttering)


def order_rules(documents: DataFrame, rules: Sequence[Rule] = RULES, rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by texts rejected per second, measured on at most ``rows`` documents."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in text_blocks(batch.column("text")):
                texts, seconds, rejected = Texts(data, bounds), [], []
                for rule in rules:
                    began = time.perf_counter()
                    rejected.append(int(rule(texts).sum()))
                    seconds.append(time.perf_counter() - began)
                yield pa.RecordBatch.from_arrays([pa.array(range(len(rules))), pa.array(seconds), pa.array(rejected)], ["rule", "seconds", "rejected"])

    sample = bounded_sample(documents.select("doc_id", "text"), F.xxhash64("doc_id"), rows)
    totals = sample.mapInArrow(measure, "rule long, seconds double, rejected long").groupBy("rule").agg(F.sum("rejected") / F.sum("seconds"))
    gain = dict(map(tuple, totals.collect()))
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -gain.get(k, 0.0))]


def cascade(texts: Texts, candidates: np.ndarray, rules: Sequence[Rule]) -> np.ndarray:
    """The candidates that every rule passes; a rule sees only what earlier ones passed."""
    kept = candidates.copy()
    for rule in rules:
        at = np.flatnonzero(kept)
        if not len(at):
            break
        kept[at[rule(texts.take(kept))]] = False
    return kept


def apply_quality_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Basic counts and verdict of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``.  NULL
    and empty texts have no words and fail.  Repeated rows are judged alike;
    other columns are left out.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in text_blocks(batch.column("text")):
                texts = Texts(data, bounds)
                counts = basic_counts(texts)
                failed = (texts.n_words < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * texts.n_words)
                columns = counts | {"base_failed": failed, "kept": cascade(texts, ~failed, rules)}
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), *map(pa.array, columns.values())], ["doc_id", *columns])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
    )


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by all rules, in the order found on a sample."""
    documents = read_table(spark, data_dir, "documents")
    return apply_quality_rules(documents, order_rules(documents))
