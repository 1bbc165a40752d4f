"""Find benchmark items inside documents, re-parameterised ones included.

Numbers, names and units become typed placeholders, so that a question keeps
its template when its values change.  Windows of five template words are
hash-joined with those of the benchmark; an item of fewer words is one window.
A capital letter at the start of a sentence may start a name or not: there, the
item decides.  It is a name if the item also has it within a sentence, or starts
several sentences with it and never has it in small letters.  Windows that match
at the same shift between item and document belong to one copy; in a copy, each
value of the item must stand for one value of the document throughout.  An item counts as leaked
where such copies hold three quarters of its windows.

Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.sources.tables import read_table, rows_without, stored

WINDOW_WORDS = 5
MIN_SHARE = 0.75

# A benchmark of up to this many windows is sent to every task; a larger one is joined by shuffle.
BROADCAST_WINDOWS = 1_000_000

UNITS = (
    "mm cm dm m km inch inches feet foot yard yards mile miles mg g kg ton tons tonne tonnes ounce ounces pound pounds ml cl l liter liters litre litres "
    "gallon gallons ms s sec second seconds min minute minutes h hour hours day days week weeks month months year years w kw v a hz khz mhz ghz kb mb gb tb "
    "percent degree degrees dollar dollars euro euros cent cents"
).split()

# A capital letter within a sentence starts a name; elsewhere it starts a name or a sentence.
# The capital comes first in the patterns: few places have one, and only there is the text before it read.
NAME_START = r"(?=\p{Lu}\p{Ll})(?<=[\p{L}\p{N},;] )"
OPEN_START = r"(?=\p{Lu}\p{Ll})(?<![\p{L}\p{N}@])"
WINDOWS = "array<struct<at:int,window:bigint,held:array<string>>>"
WORD = r"[@^]?\p{L}+|\p{N}+(?:[.,]\p{N}+)*"


def marked_words(text: Column) -> Column:
    """Words and numbers of a text, names marked with ``@`` and words that may be names with ``^``."""
    marked = F.regexp_replace(F.regexp_replace(F.translate(text, "@^", "  "), NAME_START, "@"), OPEN_START, "^")
    return F.regexp_extract_all(marked, F.lit(WORD), F.lit(0))


def plain(word: Column) -> Column:
    """A word without its mark."""
    return F.ltrim(word, F.lit("@^"))


def slot(word: Column) -> Column:
    """The placeholder of a number, name or unit; NULL for any other word."""
    return (
        F.when(word.startswith("@"), "@name")
        .when((word >= "0") & (word < ":"), "@number")
        .when((F.length(word) <= 7) & F.lower(word).isin(UNITS), "@unit")
    )


def code(word: Column) -> Column:
    """What a word is hashed as: its placeholder, or itself in small letters."""
    return F.xxhash64(F.coalesce(slot(word), F.lower(F.ltrim(word, F.lit("^")))))


def open_code(word: Column, known: Column) -> Column:
    """The code of a word, with one placeholder for all words that may be names."""
    return F.when(word.startswith("^"), F.xxhash64(F.lit("^"))).otherwise(known)


def windows_at(words: str, codes: str, starts: Column, size: int) -> Column:
    """Place, hash and words of the windows of ``size`` codes that begin at the given places."""
    # Words are taken one by one, which costs less than a slice of the array for each window.
    taken = lambda column, k: [F.get(column, k + i) for i in range(size)]
    return F.transform(starts, lambda k: F.struct(k.alias("at"), F.xxhash64(*taken(codes, k)).alias("window"), F.array(*taken(words, k)).alias("held")))


def all_windows(words: str, size: int, held: str | None = None) -> Column:
    """Windows of ``codes``, and of ``open_codes`` where a word may be a name; they hold words of ``held``, or of ``words``."""
    last = F.size(words) - size
    places = F.filter(F.transform(words, lambda word, k: F.when(word.startswith("^"), k)), lambda k: k.isNotNull())
    around = F.transform(places, lambda k: F.sequence(F.greatest(k - size + 1, F.lit(0)), F.greatest(F.least(k, last), F.lit(0))))
    near = F.filter(F.array_distinct(F.flatten(around)), lambda k: k <= last)
    found = F.concat(windows_at(held or words, "codes", F.sequence(F.lit(0), last), size), windows_at(held or words, "open_codes", near, size))
    return F.when(last >= 0, found).otherwise(F.array().cast(WINDOWS))


def document_windows(documents: DataFrame, sizes: list[int]) -> DataFrame:
    """One row per window of a document: key, number of words in the text, place, hash and the words of the window."""
    words = documents.select(F.col("doc_id").alias("doc_key"), marked_words(F.col("text")).alias("doc_words"))
    coded = words.withColumn("codes", F.transform("doc_words", code)).withColumn("open_codes", F.zip_with("doc_words", "codes", open_code))
    windows = F.concat(*(all_windows("doc_words", size) for size in sizes))
    # The size is taken first, so that no window's row carries all words of the text.
    return coded.withColumn("doc_size", F.size("doc_words")).select("doc_key", "doc_size", F.inline(windows).alias("doc_at", "window", "doc_words"))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """One row per window of an item and way to read it: key, place, hash and the words of the window."""
    marked = benchmark.select(F.col("item_id").alias("item_key"), marked_words(F.col("text")).alias("marked"))
    within = lambda word: F.array_contains("marked", F.concat(F.lit("@"), plain(word)))
    again = lambda word: (F.size(F.filter("marked", lambda other: other == word)) > 1) & ~F.array_contains("marked", F.lower(plain(word)))
    name = F.transform("marked", lambda word: F.when(word.startswith("^") & (within(word) | again(word)), F.concat(F.lit("@"), plain(word))).otherwise(word))
    coded = marked.withColumn("words", name).withColumns({"codes": F.transform("marked", code), "name_codes": F.transform("words", code)})
    coded = coded.withColumn("open_codes", F.zip_with("marked", "codes", open_code))
    windows = F.array().cast(WINDOWS)
    for size in range(1, WINDOW_WORDS + 1):
        fits = F.size("words") >= size if size == WINDOW_WORDS else F.size("words") == size
        names = windows_at("words", "name_codes", F.sequence(F.lit(0), F.size("words") - size), size)
        windows = F.when(fits, F.array_union(all_windows("marked", size, "words"), names)).otherwise(windows)
    return coded.select("item_key", F.inline(windows).alias("item_at", "window", "item_words"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of documents and benchmark items that they contain.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id``
    and ``text``.  Returns ``doc_id``, ``item_id``, ``share`` (of the item's
    windows that the document holds) and ``verbatim`` (no value differs).  NULL
    and empty texts match nothing.  An item of under five words that are all
    values matches only the same values, or a document of nothing else.  Rows
    that repeat an id are judged together.
    """
    spans = item_windows(benchmark)
    sizes = spans.groupBy("item_key").agg(F.countDistinct("item_at").alias("item_windows"))
    counts = {row["size"]: row["count"] for row in spans.groupBy(F.size("item_words").alias("size")).count().collect()}
    if sum(counts.values()) <= BROADCAST_WINDOWS:
        spans, sizes = F.broadcast(spans), F.broadcast(sizes)
    joined = document_windows(documents, sorted(counts) or [WINDOW_WORDS]).join(spans, "window").where(F.size("item_words") == F.size("doc_words"))

    words = F.arrays_zip(F.col("item_words").alias("item"), F.col("doc_words").alias("doc"))
    same = F.forall("words", lambda pair: slot(pair["item"]).isNotNull() | (F.lower(plain(pair["item"])) == F.lower(plain(pair["doc"]))))
    telling = (
        (F.size("item_words") == WINDOW_WORDS)
        | (F.col("doc_size") == F.size("item_words"))
        | F.exists("item_words", lambda word: slot(word).isNull())
        | F.forall("words", lambda pair: plain(pair["item"]) == plain(pair["doc"]))
    )
    matched = joined.withColumn("words", words).where(same & telling)
    values = F.filter("words", lambda pair: slot(pair["item"]).isNotNull())
    pairs = F.transform(values, lambda pair: F.struct(plain(pair["item"]).alias("item"), plain(pair["doc"]).alias("doc")))
    copies = (
        matched.select("doc_key", "item_key", "item_at", (F.col("doc_at") - F.col("item_at")).alias("shift"), pairs.alias("pairs"))
        .groupBy("doc_key", "item_key", "shift")
        .agg(F.collect_set("item_at").alias("held"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
        .where(F.size("pairs") == F.size(F.array_distinct(F.col("pairs.item"))))
    )
    differs = F.exists("pairs", lambda pair: pair["item"] != pair["doc"])
    found = copies.groupBy("doc_key", "item_key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("held"), (~F.bool_or(differs)).alias("verbatim")
    )
    share = F.col("held") / F.col("item_windows")
    return found.join(sizes, "item_key").where(share >= min_share).select(F.col("doc_key").alias("doc_id"), F.col("item_key").alias("item_id"), share.alias("share"), "verbatim")


def remove_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item, with all their columns."""
    leaked = stored(find_leaks(documents, benchmark).select("doc_id").distinct(), "leaked")
    return rows_without(documents, documents["doc_id"], leaked)


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
