"""Exact Jaccard join of documents on their word n-grams, with prefix trees.

Documents link when their sets of five-word shingles overlap by three quarters.
Equal sets are one set from the start.  The join then narrows down in steps
that never lose a link:

1. A set with a partner shares at least three quarters of its shingles, so at
   most a quarter is missing from the partner.  Shingles in the lower half of
   the hash space are enough to tell which sets can have a partner at all.
2. Among these sets, shingles are ordered from rare to common.  Linked sets
   share one of their first shingles, up to a quarter of the set; sets connected
   by such shingles form a block, and no link leaves a block.
3. Within a block, sets are stored in a prefix tree, common shingles first.
   Each set walks the tree once: sets with equal beginnings share the work, and
   subtrees are cut off where too few shingles remain to reach the threshold.
   Sets known to be connected aren't compared again.

A block of any size is spread over tasks of ``CHUNK_SETS`` sets; see
:func:`link_blocks`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.components import components
from ticketlake.llm.texts import LOWER_ASCII, SpanHasher, bound_batches, mix, releasing, releasing_groups, text_blocks, window_hashes, windows_inside, word_spans
from ticketlake.sources.tables import filtered_scans, read_table, rows_without, work_path

SHINGLE_WORDS = 5
CHUNK_SETS = 200
DEALT_SHINGLES = 1 << 20

# Stands for "two or more sets" where a task has already found a shingle in several.
SEVERAL = np.int64(0)

LOWER_HALF = np.uint64(1 << 63)

# Enough to tell linked sets apart: two of a trillion pairs agree.
SHORT_ID_BYTES = 5

# A shingle of a set, for ranking: rarer ones have smaller keys.  The pivot is the smallest set that has it.
RANKED = np.dtype([("key", "<u8"), ("pivot", "<i8")])


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a block of texts, ascending within each text, and the bounds of the texts in them.

    Words are lower-cased in A-Z.  A text of fewer than five words is one
    shingle; one without words has none.
    """
    data = LOWER_ASCII[data]
    starts, ends, first_word = word_spans(data, bounds)
    words = SpanHasher(data).spans(starts, ends)
    windows = window_hashes(words, SHINGLE_WORDS)
    at = np.flatnonzero(windows_inside(first_word, SHINGLE_WORDS)[: len(windows)])
    n_words = np.diff(first_word)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
    whole = [window_hashes(words[first_word[row] : first_word[row + 1]], int(n_words[row])) for row in short]
    hashes = np.concatenate([windows[at], *whole])
    rows = np.concatenate([np.searchsorted(first_word, at, "right") - 1, short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[first], np.searchsorted(rows[first], np.arange(len(bounds)))


def set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 63-bit id of each set's content, never 0."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0x5BD1E995)))])
    return ((mix(sums[bounds[1:]] - sums[bounds[:-1]]) >> np.uint64(1)) | np.uint64(1)).astype(np.int64)


def first_bits(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Hashes without their last bits: as many stay as make four bytes enough within one of ``parts`` ranges."""
    return hashes & ~np.uint64((1 << dropped_bits(parts)) - 1)


def dropped_bits(parts: int) -> int:
    return max(0, 34 - parts.bit_length())


def document_sets(documents: DataFrame, parts: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``n_low`` and ``set_id`` (NULL for an empty set) of every document.

    ``n_low`` counts the shingles in the lower half of the hash space that
    differ in their :func:`first_bits`.
    """

    @releasing
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in text_blocks(batch.column("text")):
                hashes, cuts = shingle_sets(data, bounds)
                sizes, short = np.diff(cuts), first_bits(hashes << np.uint64(1), parts)
                counted = np.append(True, short[1:] != short[:-1])[: len(short)]
                counted[cuts[:-1][sizes > 0]] = True
                low = np.append(0, np.cumsum(counted & (hashes < LOWER_HALF)))
                columns = [pa.array(sizes), pa.array(np.diff(low[cuts])), pa.array(set_ids(hashes, cuts), mask=sizes == 0)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), *columns], ["doc_id", "n_shingles", "n_low", "set_id"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(describe, f"doc_id {id_type}, n_shingles long, n_low long, set_id long")


POSTINGS = "part int, sets binary, counts binary, hashes binary"


def postings(hashes: np.ndarray, owners: np.ndarray, parts: int, short: bool = False) -> pa.RecordBatch:
    """Deal shingles out by hash range: per range the sets, how many shingles each has there, and these.

    ``short`` is for :func:`first_bits` of shingles and :func:`short_ids`.
    """
    part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    order = np.lexsort((owners, part))
    hashes, owners, part = hashes[order], owners[order], part[order]
    starts = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (owners[1:] != owners[:-1]))[: len(part)])
    counts = np.diff(np.append(starts, len(part))).astype("<u4")
    sets, begins = owners[starts], np.flatnonzero(np.append(True, np.diff(part[starts]) != 0)[: len(starts)])
    ends, stops = np.append(begins, len(starts))[1:], np.append(starts, len(part))
    if short:
        hashes = (hashes >> np.uint64(dropped_bits(parts))).astype("<u4")
    pack = pack_ids if short else np.ndarray.tobytes
    rows = [(int(part[starts[a]]), pack(sets[a:b]), counts[a:b].tobytes(), hashes[stops[a] : stops[b]].tobytes()) for a, b in zip(begins, ends, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True) if rows else ([],) * 4, (pa.int32(), *[pa.binary()] * 3), strict=True)], ["part", "sets", "counts", "hashes"])


def read_postings(table: pa.Table, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of one range and the set of each, ordered by hash and set, each pair once."""
    sets, counts, hashes = (b"".join(table.column(name).to_pylist()) for name in ("sets", "counts", "hashes"))
    owners = np.repeat(unpack_ids(sets) if short else np.frombuffer(sets, "<i8"), np.frombuffer(counts, "<u4"))
    hashes = np.frombuffer(hashes, "<u4" if short else "<u8")
    order = np.lexsort((owners, hashes))
    owners, hashes = owners[order], hashes[order]
    first = np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1]))[: len(hashes)]
    return hashes[first], owners[first]


def groups_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of each run of equal hashes."""
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    return starts, np.diff(np.append(starts, len(hashes)))


def short_ids(ids: np.ndarray) -> np.ndarray:
    """The last ``SHORT_ID_BYTES`` of set ids, as numbers."""
    return ids & ((1 << 8 * SHORT_ID_BYTES) - 1)


def pack_ids(ids: np.ndarray) -> bytes:
    return ids.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :SHORT_ID_BYTES].tobytes()


def unpack_ids(packed: bytes) -> np.ndarray:
    ids = np.zeros((len(packed) // SHORT_ID_BYTES, 8), np.uint8)
    ids[:, :SHORT_ID_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, SHORT_ID_BYTES)
    return ids.view("<i8").ravel()


def spread_shingles(documents: DataFrame, parts: int) -> DataFrame:
    """Shingles in the lower half of the hash space, by range.

    With many ranges, a set has one shingle in each at most, so both are sent
    short: four bytes of the shingle's :func:`first_bits` and the end of the
    set's id.  Where two shingles or sets agree in these, a set may count as
    having more in common with others than it has, which costs no link.

    Tasks deal out about ``DEALT_SHINGLES`` at a time.  A shingle that several
    sets have among these is sent once for all of them; the task counts it for
    the sets itself, as rows without hashes.
    """

    def deal(found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        hashes, owners = (np.concatenate(column) for column in zip(*found, strict=True))
        order = np.lexsort((owners, hashes))
        hashes, owners = hashes[order], owners[order]
        once = np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1]))[: len(hashes)]
        hashes, owners = hashes[once], owners[once]
        starts, sizes = groups_of(hashes)
        several = np.repeat(sizes > 1, sizes)
        sets, counts = np.unique(owners[several], return_counts=True)
        sent = ~several
        sent[starts] = True
        yield postings(hashes[sent], np.where(several, SEVERAL, owners)[sent], parts, short=True)
        if len(sets):
            known = (int(sets[0] % parts), pack_ids(sets), counts.astype("<u4").tobytes(), b"")
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(known, (pa.int32(), *[pa.binary()] * 3), strict=True)], ["part", "sets", "counts", "hashes"])

    @releasing
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0
        for batch in batches:
            for _, _, data, bounds in text_blocks(batch.column("text")):
                hashes, cuts = shingle_sets(data, bounds)
                low = hashes < LOWER_HALF
                found.append((first_bits(hashes[low] << np.uint64(1), parts), np.repeat(short_ids(set_ids(hashes, cuts)), np.diff(cuts))[low]))
                waiting += int(low.sum())
                if waiting >= DEALT_SHINGLES:
                    yield from deal(found)
                    found, waiting = [], 0
        if found:
            yield from deal(found)

    return documents.select("text").mapInArrow(spread, POSTINGS)


def parcels(owners: np.ndarray, values: np.ndarray, parts: int) -> pa.Table:
    """Findings about sets, addressed to the task that gathers all findings of a set: one row per task."""
    to = owners % parts
    order = np.lexsort((owners, to))
    owners, values = owners[order], values[order]
    begins, counts = groups_of(to[order])
    blobs = [pa.array([column[a : a + n].tobytes() for a, n in zip(begins, counts, strict=True)], pa.binary()) for column in (owners, values)]
    return pa.table([pa.array(to[order][begins].astype(np.int32)), *blobs], ["to", "sets", "found"])


def open_parcels(table: pa.Table, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Sets and findings of one task, as :func:`parcels` took them."""
    sets, found = (b"".join(table.column(name).to_pylist()) for name in ("sets", "found"))
    return np.frombuffer(sets, "<i8"), np.frombuffer(found, kind)


PARCELS = "to int, sets binary, found binary"


def count_shared(table: pa.Table, parts: int) -> pa.Table:
    """How many shingles of a range each set has in common with another set."""
    counted = np.array([not len(x) for x in table.column("hashes").to_pylist()])
    known = table.filter(pa.array(counted))
    hashes, owners = read_postings(table.filter(pa.array(~counted)), short=True)
    starts, sizes = groups_of(hashes)
    shared = np.repeat((sizes > 1) | (owners[starts] == SEVERAL), sizes) & (owners != SEVERAL)
    sets, counts = np.unique(owners[shared], return_counts=True)
    known_sets, known_counts = (b"".join(known.column(name).to_pylist()) for name in ("sets", "counts"))
    counts = np.append(counts, np.frombuffer(known_counts, "<u4")).astype("<u4")
    return parcels(np.append(sets, unpack_ids(known_sets)), counts, parts)


def add_up(table: pa.Table) -> pa.Table:
    """Sum of the counts of each set."""
    sets, counts = open_parcels(table, np.dtype("<u4"))
    sets, which = np.unique(sets, return_inverse=True)
    return pa.table({"short_id": sets, "shared": np.bincount(which, counts, len(sets)).astype(np.int64)})


def sets_with_partners(documents: DataFrame, sets: DataFrame, parts: int) -> DataFrame:
    """Sets that can have a partner, with the document that stands for each."""
    counted = spread_shingles(documents, parts).groupBy("part").applyInArrow(releasing_groups(lambda table: count_shared(table, parts)), PARCELS)
    shared = counted.groupBy("to").applyInArrow(releasing_groups(add_up), "short_id long, shared long")
    classes = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_low").alias("n_low"), F.first("n_shingles").alias("n_shingles"))
    missing = F.floor(F.col("n_shingles") / 4)
    classes = classes.withColumn("short_id", F.col("set_id").bitwiseAND(F.lit((1 << 8 * SHORT_ID_BYTES) - 1)))
    return classes.join(shared, "short_id", "left").where(F.coalesce("shared", F.lit(0)) >= F.col("n_low") - missing)


def candidate_sets(documents: DataFrame, sets: DataFrame, parts: int) -> DataFrame:
    """``set_id`` and shingle ``hashes`` of every set that can have a partner."""
    chosen = stored(sets_with_partners(documents, sets, parts).select("doc_id", F.col("set_id").alias("chosen")), "partners")

    @releasing
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in text_blocks(batch.column("text")):
                hashes, cuts = shingle_sets(data, bounds)
                ids = set_ids(hashes, cuts)
                same = np.flatnonzero(ids == batch.column("chosen").slice(first, end - first).to_numpy())  # an id may stand for other texts too
                yield pa.RecordBatch.from_arrays([pa.array(ids[same]), pa.array([hashes[cuts[k] : cuts[k + 1]].tobytes() for k in same], pa.binary())], ["set_id", "hashes"])

    texts = documents.select("doc_id", "text").join(chosen.where("chosen > 0"), "doc_id").select("text", "chosen")
    with filtered_scans(documents.sparkSession):
        return stored(texts.mapInArrow(read, "set_id long, hashes binary"), "candidates")


def rank_shared(table: pa.Table, parts: int) -> pa.Table:
    """For each set, its shingles of a range that other sets have too, with their rank keys and pivots."""
    hashes, owners = read_postings(table)
    starts, sizes = groups_of(hashes)
    ranked = np.empty(len(hashes), RANKED)
    ranked["key"] = np.repeat(np.minimum(sizes, (1 << 20) - 1), sizes).astype(np.uint64) << np.uint64(44) | hashes >> np.uint64(20)
    ranked["pivot"] = np.repeat(owners[starts], sizes)
    shared = np.repeat(sizes > 1, sizes)
    return parcels(owners[shared], ranked[shared], parts)


def first_pivots(found: pa.Table, sizes: pa.Table) -> pa.Table:
    """Edges from each set to the pivots of its first shingles, up to a quarter of the set."""
    sets, ranked = open_parcels(found, RANKED)
    order = np.lexsort((ranked["key"], sets))
    sets, pivots = sets[order], ranked["pivot"][order]
    starts, shared = groups_of(sets)
    ids, where = np.unique(sizes.column("set_id").to_numpy(), return_index=True)
    size = sizes.column("size").to_numpy()[where[np.searchsorted(ids, sets[starts])]]
    first = size // 4 + 1 - (size - shared)  # shingles that no other set has come before
    near = (np.arange(len(sets)) - np.repeat(starts, shared) < np.repeat(first, shared)) & (sets != pivots)
    edges = np.unique(np.stack([sets[near], pivots[near]], 1), axis=0)
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})


def block_edges(candidates: DataFrame, parts: int) -> DataFrame:
    """Edges from each set to the smallest sets that share its rarest shingles."""

    @releasing
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = batch.column("hashes").to_pylist()
            yield postings(np.frombuffer(b"".join(sets), "<u8"), np.repeat(batch.column("set_id").to_numpy(), [len(x) // 8 for x in sets]), parts)

    ranked = candidates.mapInArrow(spread, POSTINGS).groupBy("part").applyInArrow(releasing_groups(lambda table: rank_shared(table, parts)), PARCELS)
    sizes = candidates.select("set_id", (F.length("hashes") / 8).cast("long").alias("size"), (F.col("set_id") % parts).cast("int").alias("to"))
    return ranked.groupBy("to").cogroup(sizes.groupBy("to")).applyInArrow(first_pivots, "a long, b long")


class PrefixTree:
    """Sets of numbers, ascending, stored with their common beginnings shared.

    Nodes lie in depth-first order.  Each has the numbers between its parent
    and itself, its depth, the range of sets below it with their smallest and
    largest size, and the next node outside its subtree.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.order = sorted(range(len(sets)), key=lambda k: sets[k].astype(">u4").tobytes())
        ordered = [sets[k] for k in self.order]
        shared = [0] * len(ordered)
        for k in range(1, len(ordered)):
            size = min(len(ordered[k - 1]), len(ordered[k]))
            differ = np.flatnonzero(ordered[k - 1][:size] != ordered[k][:size])
            shared[k] = int(differ[0]) if len(differ) else size
        self.nodes: list[list] = []
        waiting = [(0, len(ordered), 0, -1)] if ordered else []
        parents = []
        while waiting:
            low, high, depth, parent = waiting.pop()
            end = min(shared[low + 1 : high]) if high - low > 1 else len(ordered[low])
            sizes = [len(ordered[k]) for k in range(low, high)]
            node = len(self.nodes)
            self.nodes.append([ordered[low][depth:end], end, low, high, min(sizes), max(sizes), node + 1])
            parents.append(parent)
            if high - low > 1:
                cuts = [low, *(k for k in range(low + 1, high) if shared[k] == end), high]
                waiting += [(a, b, end, node) for a, b in zip(cuts[-2::-1], cuts[:0:-1], strict=True)]
        self.parents = parents
        for node in range(len(self.nodes) - 1, 0, -1):
            self.nodes[parents[node]][6] = max(self.nodes[parents[node]][6], self.nodes[node][6])

    def partners(self, numbers: np.ndarray, size: int, width: int, skip: Callable[[int, int], bool]) -> Iterator[int]:
        """Places in ``order`` of the sets that overlap with ``numbers`` by three quarters.

        ``size`` counts all shingles of the asking set, ``width`` the numbers
        in use.  ``skip`` tells for a range of sets that no answer is needed.
        """
        member = np.zeros(width + 1, np.int64)
        member[numbers] = 1
        left = np.append(np.cumsum(member[::-1])[::-1], 0)  # numbers of the asking set from a given one on
        overlaps = [0] * len(self.nodes)
        node = 0
        while node < len(self.nodes):
            segment, depth, low, high, least, most, after = self.nodes[node]
            before = overlaps[self.parents[node]] if node else 0
            overlap = before + int(member[segment].sum()) if len(segment) else before
            overlaps[node] = overlap
            rest = min(most - depth, int(left[segment[-1] + 1])) if len(segment) else most - depth
            if 7 * (overlap + rest) < 3 * (size + least) or skip(low, high):
                node = after
                continue
            if high - low == 1:
                yield low
            node += 1


LINKS = "a long, b long, large boolean"


def link_sets(table: pa.Table, among_homes: bool) -> pa.Table:
    """Links from each set of one task to the smallest set that it is connected with.

    Guests are compared with the sets at home, and these with each other if
    asked for.  Sets of one ``label`` are connected already.
    """
    sets = [np.frombuffer(x, "<u8") for x in table.column("hashes").to_pylist()]
    ids, guest = table.column("set_id").to_numpy(), table.column("guest").to_pylist()
    _, numbers, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))  # common shingles first
    cuts = np.cumsum([0, *map(len, sets)])
    ranked = ranks[numbers]
    sets = [np.sort(ranked[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    homes = [k for k in range(len(sets)) if not guest[k]]
    tree = PrefixTree([sets[k] for k in homes])
    group = np.unique(table.column("label").to_numpy(), return_inverse=True)[1]
    places = np.array([homes[k] for k in tree.order], np.int64)
    home_group = group[places]
    for asking in [k for k in range(len(sets)) if guest[k] or among_homes]:
        own = group[asking]

        def connected(low: int, high: int) -> bool:
            return bool((home_group[low:high] == own).all())

        for place in tree.partners(sets[asking], len(sets[asking]), len(counts), connected):
            group[group == home_group[place]] = own
            home_group = group[places]
    least = np.full(len(group), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    linked = ids != least[group]
    return pa.table({"a": ids[linked], "b": least[group][linked], "large": np.array(table.column("large").to_pylist(), bool)[linked]})


def link_blocks(blocks: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every linked set that isn't its component's smallest.

    ``blocks`` has ``block``, ``set_id`` and ``hashes``.  A block is cut into
    chunks.  First each chunk is joined with itself and with the block's first
    chunk, which connects most of a group of near copies; for a block of one
    chunk, this is all.  Then the sets outside a block's largest group are
    joined with all its chunks, so that every pair of sets is compared unless
    both are known to be connected.
    """
    sizes = blocks.groupBy("block").agg(F.ceil(F.count("*") / CHUNK_SETS).alias("chunks"))
    placed = blocks.join(sizes, "block").withColumns(
        {"chunk": F.pmod(F.xxhash64("set_id"), "chunks"), "turn": F.lit(0).cast("long"), "large": F.col("chunks") > 1, "label": F.col("set_id"), "guest": F.lit(False)}
    )
    task = ["block", "chunk", "turn"]
    columns = [*task, "set_id", "label", "hashes", "guest", "large"]
    chunks = F.when(F.col("chunk") == 0, F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).otherwise(F.array("chunk"))
    first = placed.withColumn("chunk", F.explode(chunks)).withColumn("guest", (F.col("chunk") > 0) & (F.pmod(F.xxhash64("set_id"), "chunks") == 0))
    links = stored(first.select(columns).groupBy(task).applyInArrow(releasing_groups(lambda table: link_sets(table, True)), LINKS), "links")
    small = links.where("NOT large").select(F.col("a").alias("node"), F.col("b").alias("component"))
    large = placed.where("large")
    if large.isEmpty():
        return small

    known = components(links.where("large").select("a", "b"))
    labelled = stored(large.drop("label").join(known.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("label", F.coalesce("component", "set_id")), "labels")
    groups = labelled.groupBy("block", "label").agg(F.count("*").alias("members"))
    largest = groups.groupBy("block").agg(F.max_by("label", F.struct("members", "label")).alias("largest"), F.sum("members").alias("all"), F.max("members").alias("most"))
    turns = largest.where("all > most").select("block", "largest", F.ceil((F.col("all") - F.col("most")) / CHUNK_SETS).alias("turns"))
    left = labelled.join(turns, "block")
    homes = left.withColumn("turn", F.explode(F.expr("sequence(0, turns - 1)"))).select(columns)
    guests = left.where("label != largest").withColumn("turn", F.pmod(F.xxhash64("set_id", F.lit(1)), "turns"))
    guests = guests.withColumn("chunk", F.explode(F.expr("sequence(0, chunks - 1)"))).withColumn("guest", F.lit(True)).select(columns)
    more = homes.unionByName(guests).groupBy(task).applyInArrow(releasing_groups(lambda table: link_sets(table, False)), LINKS)
    return small.unionByName(components(known.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more.select("a", "b"))))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder and read back."""
    path = work_path(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of documents connected by links of Jaccard similarity 0.75 or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` of the group, for every row.  NULL texts and texts without words
    have no shingles and stay alone.  Repeated rows belong to one group; other
    columns are left out.
    """
    bound_batches(documents.sparkSession)
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = stored(document_sets(documents, parts), "sets")
    candidates = candidate_sets(documents, sets, parts)
    blocks = components(block_edges(candidates, parts)).select(F.col("node").alias("set_id"), F.col("component").alias("block"))
    roots = blocks.select(F.col("block").alias("set_id"), "block").distinct()
    members = stored(candidates.dropDuplicates(["set_id"]).join(blocks.unionByName(roots), "set_id"), "blocks")
    groups = link_blocks(members).withColumnRenamed("node", "set_id")
    labelled = sets.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    alone = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return labelled.join(smallest, "component", "left").select("doc_id", "n_shingles", alone.alias("component_id"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, the one of the smallest id, with all columns.

    Rows of one id are told apart by their texts; of rows that agree in both,
    one stays.
    """
    row_id = F.struct(documents["doc_id"], F.xxhash64(documents["text"]).alias("text_hash"))
    groups = near_duplicates(documents.select(row_id.alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("row_id"))
    counted = groups.agg(F.bool_or(F.col("doc_id") != F.col("component_id")).alias("copy"), F.count("*").alias("times"))
    copies = stored(counted.where("copy OR times > 1").select("row_id", "copy"), "copies")
    kept = rows_without(documents, F.xxhash64(row_id), copies.select(F.xxhash64("row_id")))
    again = copies.where("NOT copy")
    if again.isEmpty():
        return kept
    return kept.unionByName(documents.join(again, row_id == again["row_id"], "left_semi").dropDuplicates(["doc_id", "text"]))
