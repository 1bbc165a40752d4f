"""Extract the main text of web pages by deducing each site's template.

A page is a sequence of text blocks, each with the path of elements around it.
Text within an article (or within the main element of a page that has no
article) is the page's own and always stays.  For all other text, every element
path and every text in it has an occurrence vector: how often each different
page of the site holds it.  Tokens with equal vectors form an equivalence class.
A text in the class of the element that holds it comes with that element on
every page, so it belongs to the template; so does an element path whose text is
mostly links.  Elements of page furniture (menus, adverts, comments and the
like) belong to it with all that is nested in them.  What remains are the slots
that each page fills with its own text.

Tags are read in one pass, in time linear in the length of the page: quotes
count only around attribute values, and a tag that never ends takes the rest.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.ngram_join import stored
from ticketlake.sources.tables import read_table

# Templates of up to this many tokens in all are sent to every task; more are joined by shuffle.
BROADCAST_TOKENS = 1_000_000

# Parts that the pages of each host are split into for that shuffle.
HOST_PARTS = 64

# Elements and names of page furniture.
FURNITURE_TAGS = set("nav header footer aside form button select textarea dialog menu head title noscript iframe svg template".split())
FURNITURE_NAMES = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|primary|secondary|global|mobile|social|cookie|user)[-_])*"
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|menu|nav|navbar|navigation|newsletter"
    r"|notice|pagination|popup|promo|related|replies|respond|share|sharing|sidebar|signup|social|sponsored|subscribe|toolbar|widget)"
    r"(?:[-_](?:area|bar|banner|block|box|buttons?|container|form|icons?|inner|items?|links?|list|menu|notice|posts|section|slot|unit|widget|wrap|wrapper|[0-9]+))*"
)

# Elements that hold the page or its article; a form may be wrapped around them, other furniture elements have articles of their own.
CONTENT_TAGS = set("html body main article".split())
ASIDE_TAGS = FURNITURE_TAGS - {"form", "head"}
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())

# Elements that end where another of their kind, or a block for a paragraph, begins.
CLOSED_BY_KIND = set("p li dt dd tr td th option".split())

TAG = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<raw>script|style|textarea|noscript|template|svg)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*(?:>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<more>(?:=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+)|[^>=]++)*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)


class Block(NamedTuple):
    """A run of text with the path of the elements around it, how much of it is links, and whether it is the page's own."""

    path: int
    text: str
    linked: int
    own: bool


class Element(NamedTuple):
    """An open element; ``block`` is the place of the innermost element around it that is no inline one."""

    name: str
    path: int
    furniture: bool
    block: int
    article: bool = False
    main: bool = False
    link: bool = False


def token(path: int, text: str) -> int:
    """Code of an element or text below a path."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8, key=path.to_bytes(8, signed=True)).digest(), signed=True)


def is_furniture(name: str, names: str, in_article: bool) -> bool:
    """Whether an element is page furniture by itself; the header of an article holds its title."""
    if name in CONTENT_TAGS or (in_article and name == "header"):
        return False
    return name in FURNITURE_TAGS or any(FURNITURE_NAMES.fullmatch(x) and not (in_article and "header" in x) for x in names.split())


def text_blocks_of(source: str) -> list[Block]:
    """Text blocks of a page in order, without those in page furniture."""
    stack, opened = [Element("", 0, False, 0)], Counter()
    found, pieces, linked, at = [], [], 0, 0
    article_found = False

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text and not stack[-1].furniture:
            found.append((stack[-1], text, linked))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        text = html.unescape(text)
        pieces.append(text)
        if stack[-1].link:
            linked += len(text.strip())

    def close(depth: int) -> None:
        opened.subtract(x.name for x in stack[depth:])
        del stack[depth:]

    for tag in TAG.finditer(source):
        if tag.start() > at:
            add(source[at : tag.start()])
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        inline = name in INLINE_TAGS
        if not inline:
            flush()
        elif name == "br":
            pieces.append(" ")
        if tag["end"]:
            if opened[name] > 0:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name))
            continue
        if name in CLOSED_BY_KIND or (not inline and name not in VOID_TAGS):
            kind = name if name in CLOSED_BY_KIND else "p"
            if stack[stack[-1].block].name == kind:
                close(stack[-1].block)
        if name in VOID_TAGS:
            continue
        names = " ".join(x.strip("\"'") for x in NAMES.findall(tag["more"])).lower()
        first = name in ("html", "body") and not opened[name]
        if first or (name in CONTENT_TAGS and not article_found and not any(opened[x] > 0 for x in ASIDE_TAGS)):
            depth = len(stack) - 1
            while stack[depth].furniture:  # what is around the article is no furniture
                stack[depth] = stack[depth]._replace(furniture=False)
                depth -= 1
        around = stack[-1]
        article_found |= name == "article" and not around.furniture
        furniture = around.furniture or is_furniture(name, names, around.article)
        path = around.path if inline else token(around.path, f"{name} {names}")
        block = around.block if inline else len(stack)
        stack.append(Element(name, path, furniture, block, around.article or name == "article", around.main or name == "main", around.link or name == "a"))
        opened[name] += 1
    if at < len(source):
        add(source[at:])
    flush()
    in_article = any(element.article for element, _, _ in found)
    return [Block(element.path, text, linked, element.article if in_article else element.main) for element, text, linked in found]


def page_tokens(pages: DataFrame) -> DataFrame:
    """Element paths and texts outside the articles with their counts, once for every different page of a host.

    ``text`` is NULL for the path itself; ``page`` is a hash of the page's
    text, so that copies of a page are one page.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some.slice(k, 256) for some in batches for k in range(0, some.num_rows, 256)):
            rows = []
            for host, source in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                blocks = text_blocks_of(source or "")
                others = [block for block in blocks if not block.own]
                if not others:
                    continue
                page = token(0, "\n".join(block.text for block in blocks))
                held, chars, links = Counter(), Counter(), Counter()
                for block in others:
                    held[block.path, None] += 1
                    held[block.path, token(block.path, block.text)] += 1
                    chars[block.path, None] += len(block.text)
                    links[block.path, None] += block.linked
                rows += [(host, page, *key, times, chars[key], links[key]) for key, times in held.items()]
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], pa.int64()) for k in range(7)], ["host", "page", "path", "text", "times", "chars", "linked"])

    found = pages.select("host", "html").mapInArrow(scan, "host long, page long, path long, text long, times long, chars long, linked long")
    return found.groupBy("host", "page", "path", "text").agg(*(F.max(name).alias(name) for name in ("times", "chars", "linked")))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """Template tokens of every host: its link paths, and the constant texts that two or more different pages share."""
    vector = F.bit_xor(F.xxhash64("page", "times")).alias("vector")
    shared = (F.min("page") != F.max("page")).alias("shared")
    counted = page_tokens(pages).groupBy("host", "path", "text").agg(vector, shared, F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
    common = stored(counted.where("shared OR linked * 2 > chars"), "page-tokens")
    texts = common.where("shared AND text IS NOT NULL")
    classes = texts.join(common.where("shared AND text IS NULL").select("host", "path", "vector"), ["host", "path", "vector"])
    links = common.where("text IS NULL AND linked * 2 > chars")
    parts = links.select("host", F.col("path").alias("token")).unionByName(classes.select("host", F.col("text").alias("token")))
    return parts.groupBy("host").agg(F.collect_set("token").alias("template"))


def extract_text(pages: DataFrame, broadcast_tokens: int = BROADCAST_TOKENS) -> DataFrame:
    """Main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Returns ``page_id``,
    ``url``, ``text`` (blocks joined by line feeds; empty if none) and
    ``n_chars``.  NULL and empty pages give an empty text; pages without a host
    are one site; repeated rows give equal rows and change no other page; other
    columns are left out.  Templates of over ``broadcast_tokens`` tokens are
    joined by shuffle, with the pages of each host in ``HOST_PARTS`` parts.
    """
    host = F.xxhash64(F.coalesce(F.lower(F.regexp_extract("url", "^[^/]*//([^/?#]*)", 1)), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    templates = stored(deduce_templates(pages), "templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True):
                known = frozenset(template or ())
                slots = (x.text for x in text_blocks_of(source or "") if x.own or not (x.path in known or token(x.path, x.text) in known))
                texts.append("\n".join(slots))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    if (templates.agg(F.sum(F.size("template"))).first()[0] or 0) <= broadcast_tokens:
        matched = pages.join(F.broadcast(templates), "host", "left")
    else:
        parts = templates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
        matched = pages.withColumn("part", F.pmod(F.xxhash64("html"), F.lit(HOST_PARTS)).cast("int")).join(parts, ["host", "part"], "left")
    id_type = pages.schema["page_id"].dataType.simpleString()
    texts = matched.select("page_id", "url", "html", "template").mapInArrow(extract, f"page_id {id_type}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(read_table(spark, data_dir, "pages"))
