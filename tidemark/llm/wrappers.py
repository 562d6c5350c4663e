"""Extract the main text of web pages using per-host wrapper induction.

Every page of a host is aligned with a model page of typical size, whose nodes are the *slots*. A slot whose
text repeats across articles is template boilerplate; a slot whose text varies holds content. In a slot with
both, only the constant texts are boilerplate. Since ads and comments vary too, the page's own markup is
then used to narrow the varying slots down to the article.

Repetition is counted in *stories* (deduplicated articles): pages with almost no unique text are
near-duplicates and count as one story.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import accumulate

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat_ws,
    floor,
    lit,
    log2,
    lower,
    map_from_entries,
    min_by,
    nullif,
    octet_length,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from tidemark.functions.columns import count_rows
from tidemark.llm.articles import Line, select_article_lines
from tidemark.llm.dom import PROSE_TAGS, Page
from tidemark.llm.tasks import map_rows, map_stream
from tidemark.llm.tree_matching import TreeMatcher, Shape
from tidemark.operators.joins import lookup_join
from tidemark.storage.scratch import Materialized, store

# Minimum support (distinct stories) for a text, and for its slot's texts on average, to count as boilerplate.
# The higher threshold applies inside article markup, and to text that makes up most of a page.
_STORIES_FOR_PROOF = 2
_STORIES_FOR_STRONG_PROOF = 5

# In a slot that also has varying texts, a text is constant if it occurs in at least 1 in N of the slot's stories.
_CONSTANT_ONE_IN = 32

# A page is a distinct story if at least this many characters, or half of its text, are unique to it.
_MIN_STORY_CHARS = 80

_SLOT_COLUMNS = ["host", "slot", "in_article"]

# The slot index, and whether the slot is inside article markup.
_SlotKey = tuple[int, bool]


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Induce a wrapper for each `host` in `pages` (`url`, `html`): a `model` tree and its `template`.

    The template lists a whole slot if all of its texts repeat, and otherwise each of the slot's constant texts
    (at most 32). Each entry maps to its support, the number of stories it occurs in. Pages with no host or null
    html are skipped, and duplicate rows count once. Ties for the model page are broken by hash, so the result
    is deterministic. Other columns are ignored, and empty input gives empty output.
    """
    valid_pages = _with_host(pages).where(
        col("host").isNotNull() & col("html").isNotNull()
    )
    models = _select_model_trees(valid_pages)

    def fingerprint_pages(rows):
        for (host,), page in _align_pages(rows):
            for fingerprint in _iter_page_fingerprints(page):
                yield host, *fingerprint

    fingerprints = map_stream(
        lookup_join(valid_pages, models, ["host"]).select("html", "model", "host"),
        fingerprint_pages,
        "host string, slot int, in_article boolean, text long, chars long, "
        "page long, page_chars long, bulk long",
        rows_per_batch=4096,
    )
    story_texts = (
        _with_stories(store(fingerprints.distinct()).rows)
        .select(*_SLOT_COLUMNS, "text", "story")
        .distinct()
    )
    texts = store(
        story_texts.groupBy(*_SLOT_COLUMNS, "text").agg(count_rows().alias("stories"))
    ).rows
    support = col("stories")
    min_support = when(col("in_article"), _STORIES_FOR_STRONG_PROOF).otherwise(
        _STORIES_FOR_PROOF
    )
    slots = texts.groupBy(_SLOT_COLUMNS).agg(
        avg(support).alias("mean"),
        F.min(support).alias("fewest"),
        F.sum(support).alias("total"),
    )
    slots = store(slots.where(col("mean") >= min_support))
    template_slots = slots.rows.withColumn("stories", col("fewest")).where(
        support >= min_support
    )
    is_constant = (
        (col("fewest") < min_support)
        & (support >= min_support)
        & (support * _CONSTANT_ONE_IN >= col("total"))
    )
    entries = (
        lookup_join(texts, slots, _SLOT_COLUMNS)
        .where(is_constant)
        .unionByName(template_slots, allowMissingColumns=True)
    )
    entry = struct(
        concat_ws(":", "slot", col("in_article").cast("int"), "text"), support
    )
    templates = entries.groupBy("host").agg(
        map_from_entries(collect_list(entry)).alias("template")
    )
    return models.rows.join(templates, "host", "left")


def extract_articles(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the article `text` for each row of `pages` (`page_id`, `url`, `html`).

    HTML character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines; `<br>` starts a new block. Null or empty html gives empty text, and malformed html is parsed on a
    best-effort basis. A page with no host or wrapper is extracted from its markup alone. Duplicate rows are kept
    but add no support to a template. Other columns are ignored, and empty input gives empty output.

    Pages may have any depth and length. Memory and time are linear, except that aligning a sequence of
    siblings with a different sequence in the model takes time proportional to the product of their lengths.
    """

    def extract(rows):
        for (page_id, url, template), page in _align_pages(rows):
            yield page_id, url, "\n".join(
                text
                for _, text, _ in _extract_article_lines(page, dict(template or ()))
            )

    joined = lookup_join(
        _with_host(pages, "page_id"), store(wrappers), ["host"], "left"
    )
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return map_stream(
        joined.select("html", "model", "page_id", "url", "template"), extract, schema
    )


def assign_slots(page: Page, model: Shape, matcher: TreeMatcher) -> None:
    """Set each matched node's `slot` to the preorder index of the model node it matches.

    Descendants of a list or table inherit its slot.
    """
    stack = [(page.root, model, 0)]
    while stack:
        node, model_node, slot = stack.pop()
        node.slot = slot
        if node.label in PROSE_TAGS or model_node is None:
            stack += [(child, None, slot) for child in node.children]
        elif node.children:
            slots = list(
                accumulate(
                    (child.size for child in model_node.children), initial=slot + 1
                )
            )
            for run_idx, model_idx in matcher.match(node.shape, model_node)[1]:
                stack += [
                    (child, model_node.children[model_idx], slots[model_idx])
                    for child in node.runs[run_idx]
                ]


def _with_host(pages: DataFrame, *extra_cols: str) -> DataFrame:
    host = lower(
        regexp_extract("url", r"^\s*[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    )
    return pages.select(*extra_cols, "url", "html", nullif(host, lit("")).alias("host"))


def _select_model_trees(pages: DataFrame) -> Materialized:
    """Return the tree shape of each host's smallest page at or above the geometric mean of its distinct page sizes."""
    hashed_pages = pages.withColumns(
        {"bytes": octet_length("html"), "hash": xxhash64("html")}
    )
    sizes = store(
        hashed_pages.groupBy("host", "bytes").agg(F.min("hash").alias("hash"))
    ).rows
    # Quantize to integers so that the sum does not depend on aggregation order.
    log_size = floor(16 * log2(col("bytes") + 1))
    candidates = lookup_join(
        sizes, store(sizes.groupBy("host").agg(avg(log_size).alias("mean"))), ["host"]
    ).where(log_size >= col("mean"))
    model_keys = store(
        candidates.groupBy("host").agg(min_by("hash", "bytes").alias("hash"))
    )
    model_pages = (
        lookup_join(hashed_pages, model_keys, ["host", "hash"])
        .select("host", "html")
        .dropDuplicates(["host"])
    )

    def build_model(host: str, html: str) -> Iterator[tuple[str, str]]:
        yield host, Page(html).root.shape.to_json()

    return store(map_rows(model_pages, build_model, "host string, model string"))


def _with_stories(fingerprints: DataFrame) -> DataFrame:
    """Add a `story` column: the page's hash if it has enough unique text, otherwise its dominant text's (`bulk`)."""
    texts = fingerprints.groupBy(*_SLOT_COLUMNS, "text").agg(
        F.min("page").alias("page"),
        F.max("page").alias("last"),
        F.max("chars").alias("chars"),
    )
    unique_chars = (
        texts.where(col("page") == col("last"))
        .groupBy("host", "page")
        .agg(F.sum("chars").alias("own"))
    )
    is_distinct = (col("own") >= _MIN_STORY_CHARS) | (
        2 * col("own") >= col("page_chars")
    )
    story = when(is_distinct, col("page")).otherwise(col("bulk"))
    return lookup_join(
        fingerprints.dropna(subset="slot"),
        store(unique_chars),
        ["host", "page"],
        "left",
    ).withColumn("story", story)


def _align_pages(rows: Iterator[tuple]) -> Iterator[tuple[list, Page]]:
    """For each `(html, model, ...)` row, yield the remaining values and the parsed page with slots assigned."""
    matcher = TreeMatcher()
    parse_shape = lru_cache(maxsize=1024)(Shape.from_json)
    for html, model, *extra_values in rows:
        page = Page(html)
        if model:
            matcher.forget_if_full()
            assign_slots(page, parse_shape(model), matcher)
        yield extra_values, page


def _iter_page_fingerprints(page: Page) -> Iterator[tuple]:
    """Yield each slot's key, text hash and article character count, then the whole article's hash and count.

    The last field is the hash of the dominant text: that of the slot contributing most to the article.
    """
    text_hashes = _text_hashes_by_slot(page)
    article = select_article_lines(page, page.lines)
    chars = _count_body_chars(article)
    page_fingerprint = (
        _hash_lines(article),
        chars.total(),
        text_hashes[max(chars, key=chars.get)] if chars else 0,
    )
    for slot_key, text_hash in text_hashes.items():
        yield *slot_key, text_hash, chars[slot_key], *page_fingerprint


def _extract_article_lines(page: Page, template: Mapping[str, int]) -> list[Line]:
    """Return the article's lines with template boilerplate removed."""
    support = {}
    for (slot, in_article), text_hash in (
        _text_hashes_by_slot(page).items() if template else ()
    ):
        template_key = f"{slot}:{in_article:d}"
        if story_count := template.get(template_key) or template.get(
            f"{template_key}:{text_hash}"
        ):
            support[slot, in_article] = story_count
    article = select_article_lines(page, page.lines)
    if not support:
        return article

    chars = _count_body_chars(article)
    remaining_chars = sum(
        count for slot_key, count in chars.items() if slot_key not in support
    )
    if 2 * remaining_chars < chars.total():
        # Treat text that makes up most of a page as content, unless enough other text remains and support is high.
        for slot_key in chars.keys() & support.keys():
            _, in_article = slot_key
            if (
                in_article
                or remaining_chars < _MIN_STORY_CHARS
                or support[slot_key] < _STORIES_FOR_STRONG_PROOF
            ):
                del support[slot_key]
    return select_article_lines(
        page,
        [
            line
            for line in page.lines
            if _slot_key(line) not in support or _is_title(line)
        ],
    )


def _slot_key(line: Line) -> _SlotKey:
    return line[0].slot, line[0].in_main


def _is_title(line: Line) -> bool:
    return line[0].tag == "h1" and line[0].in_main


def _text_hashes_by_slot(page: Page) -> dict[_SlotKey, int]:
    """Hash the text for each slot key. All nodes without a slot are treated as one slot."""
    lines_by_slot = defaultdict(list)
    for line in page.lines:
        lines_by_slot[_slot_key(line)].append(line)
    return {slot_key: _hash_lines(lines) for slot_key, lines in lines_by_slot.items()}


def _count_body_chars(lines: list[Line]) -> Counter[_SlotKey]:
    """Count the characters for each slot key, excluding titles."""
    chars = Counter()
    for line in lines:
        if line[0].tag != "h1":
            chars[_slot_key(line)] += len(line[1])
    return chars


def _hash_lines(lines: list[Line]) -> int:
    return (
        xxhash.xxh3_64_intdigest("\n".join(text for _, text, _ in lines).encode()) >> 1
    )
