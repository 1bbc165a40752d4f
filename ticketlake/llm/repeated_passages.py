"""Remove passages that occur more than once anywhere in a corpus.

A byte goes if a string of ``REPEAT_BYTES`` bytes that covers it also starts at
another place, in the same text or in any other.

Every such string has one anchor: the ``ANCHOR_BYTES`` within it of the smallest
hash.  Equal strings have equal anchors, so the texts around equal anchors hold
every repeat.  Anchors that occur once are done.  Where the whole surroundings
of an anchor occur twice, all of them are repeated.  The remaining, different
surroundings of one anchor form a suffix array, sorted by what follows the
anchor.  A stack scan of its common prefixes yields the tree of intervals with
all occurrences of each repeated continuation; within an interval, the
occurrences are compared by how far they also agree to the left.

An anchor with more than ``ARRAY_SUFFIXES`` different surroundings is split up by
content instead: each string of its surroundings is hashed and sent to the task
of its hash.  Both ways give the same, exact result.

Passages can be measured in words as well.  Each word then becomes a code of
``CODE_BYTES``, and repeats are looked for in the strings of these codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.ngram_join import PARCELS, POSTINGS, groups_of, open_parcels, parcels, postings, read_postings, stored
from ticketlake.llm.texts import SpanHasher, bound_batches, mix, releasing, releasing_groups, squeeze, text_blocks, unsqueeze, utf8_rows, word_spans
from ticketlake.sources.tables import filtered_scans, passing_tables, read_table

REPEAT_BYTES = 400

# Long enough that different passages seldom have an anchor in common, whose surroundings would have to be compared.
ANCHOR_BYTES = 128
ARRAY_SUFFIXES = 200

# A repeated passage of over 50 words is no text of its own, however short its words are.
PASSAGE_WORDS = 51

# Seven bits each, so that codes are valid text.
CODE_BYTES = 5

# How far repeats reach to both sides of an anchor's start.  All of them hold the anchor, so together they are one span.
REACH = np.dtype([("before", "<i4"), ("after", "<i4")])
REACHES = "around long, before int, after int"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def find_anchors(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in its text, anchor hash and hash of the surroundings, for every anchor of a block."""
    before = size - ANCHOR_BYTES
    if len(data) < size:
        return (np.zeros(0, np.int64),) * 4
    hasher = SpanHasher(data)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = hasher.spans(at, at + ANCHOR_BYTES)
    low = np.uint64(2 ** int(len(data)).bit_length() - 1)
    smallest = sliding_minimum(hashes & ~low | at.astype(np.uint64), before + 1)  # the first of equals
    starts = np.arange(len(smallest))
    row = np.searchsorted(bounds, starts, "right") - 1
    places = np.unique(smallest[starts + size <= bounds[row + 1]] & low).astype(np.int64)
    row = np.searchsorted(bounds, places, "right") - 1
    left, right = np.maximum(places - before, bounds[row]), np.minimum(places + size, bounds[row + 1])
    around = mix(hasher.spans(left, right) + (places - left).astype(np.uint64)) ^ hashes[places]
    return row, places - bounds[row], hashes[places].view(np.int64), (around >> np.uint64(1)).astype(np.int64)


def anchor_table(texts: DataFrame, size: int) -> DataFrame:
    """``key``, ``place``, ``anchor`` and ``around`` (the surroundings' hash) of every anchor."""

    @releasing
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, bounds in text_blocks(batch.column("text")):
                row, place, anchor, around = find_anchors(data, bounds, size)
                yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(row + first)), pa.array(place.astype(np.int32)), pa.array(anchor), pa.array(around)], ["key", "place", "anchor", "around"])

    return texts.mapInArrow(scan, "key long, place int, anchor long, around long")


def cut_surroundings(texts: DataFrame, wanted: DataFrame, size: int, in_words: bool, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The bytes before (reversed) and from each wanted anchor on, with its other columns."""
    per_text = store(wanted.groupBy("key").agg(F.collect_list(F.struct("place", "anchor", "around", "contexts")).alias("wanted")), "wanted")

    @releasing
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8_rows(batch.column("text"))
            rows = batch.column("wanted")
            found = rows.flatten()
            row = np.repeat(np.arange(batch.num_rows), rows.value_lengths().to_numpy(zero_copy_only=False))
            place = found.field("place").to_numpy() + bounds[row]
            left = [data[max(p - size + ANCHOR_BYTES, a) : p][::-1].tobytes() for p, a in zip(place, bounds[row], strict=True)]
            right = [data[p : min(p + size, b)].tobytes() for p, b in zip(place, bounds[row + 1], strict=True)]
            columns = [found.field("anchor"), found.field("around"), found.field("contexts"), pa.array(left, pa.binary()), pa.array(right, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "around", "contexts", "left", "right"])

    chosen = texts.join(per_text.where(F.size("wanted") > 0), "key")
    with filtered_scans(texts.sparkSession):
        return store((word_codes(chosen) if in_words else chosen).select("text", "wanted").mapInArrow(cut, "anchor long, around long, contexts long, left binary, right binary"), "surroundings")


def common_prefix(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    return int((np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)).argmax())


def prefix_intervals(ordered: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Length, first and end place of every maximal run of sorted strings with a common prefix."""
    stack = [(0, 0)]
    for k in range(1, len(ordered) + 1):
        shared = common_prefix(ordered[k - 1], ordered[k]) if k < len(ordered) else 0
        first = k - 1
        while stack[-1][0] > shared:
            length, first = stack.pop()
            yield length, first, k
        if stack[-1][0] < shared:
            stack.append((shared, first))


def repeats_around(left: list[bytes], right: list[bytes], size: int) -> np.ndarray:
    """For each surroundings of one anchor, how far around the anchor they recur elsewhere."""
    reach = np.zeros(len(right), REACH)
    order = sorted(range(len(right)), key=right.__getitem__)
    for length, first, end in prefix_intervals([right[k] for k in order]):
        members = sorted(order[first:end], key=left.__getitem__)
        agree = np.array([0, *(common_prefix(left[a], left[b]) for a, b in zip(members[:-1], members[1:], strict=True)), 0])
        before = np.maximum(agree[:-1], agree[1:])
        long = before + length >= size
        at = np.array(members)[long]
        reach["before"][at] = np.maximum(reach["before"][at], before[long])
        reach["after"][at] = np.maximum(reach["after"][at], length)
    return reach


def reach_table(around: np.ndarray, reach: np.ndarray) -> pa.Table:
    return pa.table({"around": around, "before": reach["before"], "after": reach["after"]})


def scan_suffix_arrays(table: pa.Table, size: int) -> pa.Table:
    """Reach of the repeats around the anchors of one task."""
    anchors = table.column("anchor").to_numpy()
    order = np.argsort(anchors, kind="stable")
    left, right = (table.column(k).to_pylist() for k in ("left", "right"))
    reach = np.zeros(len(order), REACH)
    for first, count in zip(*groups_of(anchors[order]), strict=True):
        members = order[first : first + count]
        reach[members] = repeats_around([left[k] for k in members], [right[k] for k in members], size)
    found = reach["after"] > 0
    return reach_table(table.column("around").to_numpy()[found], reach[found])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching spans made one, in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    apart = np.flatnonzero(starts[1:] > ends[:-1])
    return starts[np.append(0, apart + 1)], ends[np.append(apart, len(ends) - 1)]


def spread_strings(contexts: DataFrame, parts: int, size: int) -> DataFrame:
    """Every string of ``size`` bytes around the given anchors, by hash; the low 9 bits hold its place.

    The hash covers the anchor and its place in the string, because one string
    of a text lies around several anchors.
    """

    @releasing
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for anchor, around, left, right in zip(*(batch.column(k).to_pylist() for k in ("anchor", "around", "left", "right")), strict=True):
                data = np.frombuffer(left[::-1] + right, np.uint8)
                at = np.arange(min(len(left), len(data) - size) + 1)
                before = (len(left) - at).astype(np.uint64)
                place = mix(before + np.uint64(anchor % 2**64))
                hashes.append(mix(SpanHasher(data).spans(at, at + size) + place) & ~np.uint64(511) | before)
                owners.append(np.full(len(at), around))
            yield postings(np.concatenate(hashes), np.concatenate(owners), parts)

    return contexts.select("anchor", "around", "left", "right").mapInArrow(spread, POSTINGS)


def match_strings(table: pa.Table, parts: int, size: int) -> pa.Table:
    """Reach of the strings of one hash range that occur twice, addressed by surroundings."""
    hashes, owners = read_postings(table)
    _, times = groups_of(hashes >> np.uint64(9))
    again = np.repeat(times > 1, times)
    before = (hashes[again] & np.uint64(511)).astype(np.int32)
    return parcels(*widest(owners[again], before, size - before), parts)


def widest(around: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each surroundings once, with the farthest reach to both sides."""
    order = np.argsort(around, kind="stable")
    starts, _ = groups_of(around[order])
    reach = np.zeros(len(starts), REACH)
    if len(starts):
        reach["before"] = np.maximum.reduceat(before[order], starts)
        reach["after"] = np.maximum.reduceat(after[order], starts)
    return around[order][starts], reach


def gather_reach(table: pa.Table) -> pa.Table:
    around, reach = open_parcels(table, REACH)
    return reach_table(*widest(around, reach["before"], reach["after"]))


def repeated_spans(texts: DataFrame, size: int = REPEAT_BYTES, in_words: bool = False) -> DataFrame:
    """``key`` and ``spans`` (start and end, which may lie outside the text) of each text with repeated passages of ``size`` bytes or more.

    ``texts`` has ``key`` and ``text``; ``size`` is over ``ANCHOR_BYTES`` and under 512.
    With ``in_words``, all this is about the :func:`word_codes` of the texts.
    """
    with passing_tables(texts.sparkSession) as store:
        return stored(spans_by_text(texts, size, in_words, store), "spans")


def spans_by_text(texts: DataFrame, size: int, in_words: bool, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """:func:`repeated_spans`, still to be computed from tables that ``store`` keeps."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchors = store(anchor_table(word_codes(texts) if in_words else texts, size), "anchors")
    again = anchors.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    shared = store(anchors.join(again, "anchor"), "shared-anchors")

    classes = shared.groupBy("anchor", "around").agg(F.count("*").alias("times"), F.min(F.struct("key", "place")).alias("one"))
    contexts = classes.groupBy("anchor").agg(F.count("*").alias("contexts"))
    whole = classes.where("times > 1").select("around", F.lit(size - ANCHOR_BYTES).alias("before"), F.lit(size).alias("after"))
    wanted = classes.join(contexts.where("contexts > 1"), "anchor").select("one.key", "one.place", "anchor", "around", "contexts")
    around = cut_surroundings(texts, wanted, size, in_words, store)
    arrays = around.where(F.col("contexts") <= ARRAY_SUFFIXES).groupBy(F.pmod("anchor", F.lit(8 * parts))).applyInArrow(releasing_groups(lambda table: scan_suffix_arrays(table, size)), REACHES)
    matched = spread_strings(around.where(F.col("contexts") > ARRAY_SUFFIXES), parts, size).groupBy("part").applyInArrow(releasing_groups(lambda table: match_strings(table, parts, size)), PARCELS)
    strings = matched.groupBy("to").applyInArrow(releasing_groups(gather_reach), REACHES)
    reach = whole.unionByName(arrays).unionByName(strings).groupBy("around").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    span = F.struct((F.col("place") - F.col("before")).alias("start"), (F.col("place") + F.col("after")).alias("end"))
    return shared.join(reach, "around").groupBy("key").agg(F.collect_list(span).alias("spans"))


def word_codes(texts: DataFrame) -> DataFrame:
    """The rows, their ``text`` replaced by a code of ``CODE_BYTES`` for each word and nothing between them."""
    shifts = np.arange(0, 7 * CODE_BYTES, 7, dtype=np.uint64)

    @releasing
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in text_blocks(batch.column("text")):
                starts, ends, first_word = word_spans(data, bounds)
                codes = (SpanHasher(data).spans(starts, ends)[:, None] >> shifts & np.uint64(127)).astype(np.uint8).tobytes()
                cuts = (first_word * CODE_BYTES).tolist()
                coded = pa.array([codes[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()).cast(pa.string())
                yield batch.slice(first, end - first).set_column(batch.schema.get_field_index("text"), "text", coded)

    return texts.mapInArrow(encode, texts.schema)


def spans_of_rows(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Starts and ends of the spans of each row."""
    cuts = np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
    starts, ends = (column.flatten().field(name).to_numpy() for name in ("start", "end"))
    return [(starts[a:b], ends[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def spans_of_words(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words lie in a text whose codes are within the given spans; codes cut in half don't count."""
    begins, stops, _ = word_spans(text, np.array([0, len(text)]))
    first, last = merge_spans(np.maximum(starts, 0), np.minimum(ends, len(begins) * CODE_BYTES))
    return begins[-(-first // CODE_BYTES)], stops[last // CODE_BYTES - 1]


def left_over(documents: DataFrame, as_text: bool = False, words: int | None = None) -> DataFrame:
    """What is left of the texts of documents.

    Returns ``row`` (a struct of all columns but ``text``), ``text`` and
    ``repeats``: a struct of ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``
    (the remaining bytes, or their text without characters cut in half).  NULL
    and empty texts have nothing to remove; copies of a row lose the same.

    With ``words``, repeated passages of that many words go too, whatever their
    length in bytes and the white space between the words.
    """
    bound_batches(documents.sparkSession)
    others = [name for name in documents.columns if name != "text"]
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*others).alias("row"), "text")
    found = repeated_spans(keyed.select("key", "text"))
    if words:
        passages = repeated_spans(keyed.select("key", "text"), words * CODE_BYTES, in_words=True)
        found = found.join(passages.withColumnRenamed("spans", "passages"), "key", "full")
    else:
        found = found.withColumn("passages", F.lit(None).cast(found.schema["spans"].dataType))

    @releasing
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = unsqueeze(batch.column("text"))
            data, bounds = utf8_rows(texts)
            sizes = np.diff(bounds)
            spans, passages = (spans_of_rows(batch.column(name)) for name in ("spans", "passages"))
            removed, runs, kept = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
            for k, size in enumerate(sizes):
                text, (starts, ends) = data[bounds[k] : bounds[k + 1]], spans[k]
                if len(passages[k][0]):
                    more = spans_of_words(text, *passages[k])
                    starts, ends = np.append(starts, more[0]), np.append(ends, more[1])
                if not len(starts):
                    kept.append(text.tobytes())
                    continue
                first, last = merge_spans(np.maximum(starts, 0), np.minimum(ends, size))
                removed[k], runs[k] = (last - first).sum(), len(first)
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip([0, *last], [*first, size], strict=True)))
            left = pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), texts, pa.StructArray.from_arrays([*map(pa.array, (sizes, removed, runs)), left], ["n_bytes", "n_removed", "n_spans", "kept"])], ["row", "text", "repeats"])

    result = f"row {keyed.schema['row'].dataType.simpleString()}, text string, repeats struct<n_bytes:long,n_removed:long,n_spans:long,kept:{'string' if as_text else 'binary'}>"
    return squeeze(keyed).join(found, "key", "left").select("row", "text", "spans", "passages").mapInArrow(cut, result)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Documents with all their columns, then ``repeats`` as in :func:`left_over`; it replaces a column of that name."""
    others = [F.col("text") if name == "text" else F.col("row").getField(name).alias(name) for name in documents.columns if name.lower() != "repeats"]
    return left_over(documents).select(*others, "repeats")


def cut_repeats(documents: DataFrame) -> DataFrame:
    """Documents without their repeated passages, those of over 50 short words included, with all their columns.

    Documents that consist of nothing else are left out; ``n_chars``, where
    there is one, follows the text.  NULL and empty texts stay as they are;
    repeated rows are copies of each other, so that they lose what they share.
    """
    left = left_over(documents, as_text=True, words=PASSAGE_WORDS)
    changed = F.col("repeats.n_removed") > 0
    kept = left.where(~changed | (F.trim("repeats.kept") != ""))
    columns = {name: F.col("row").getField(name) for name in documents.columns if name != "text"}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length("repeats.kept")).otherwise(columns["n_chars"]).cast(documents.schema["n_chars"].dataType)
    columns["text"] = F.when(changed, F.col("repeats.kept")).otherwise(F.col("text"))
    return kept.select(*(columns[name].alias(name) for name in documents.columns))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages take from every document, with the SHA-256 of the rest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))
