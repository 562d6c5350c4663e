"""Find benchmark items in documents by MinHash containment search, using only built-in Spark functions.

Items are bucketed by size in powers of two. An item's sketch is its k smallest shingle hashes, where k
is derived from the bucket's upper bound and is large enough that any document meeting the containment
threshold must contain part of the sketch. Unlike LSH banding on a Jaccard threshold, this has no false
negatives, regardless of document length. Candidates are then verified against the actual shingles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_sort,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tidemark.functions.columns import compute_once, ceil_div
from tidemark.operators.joins import lookup_join, with_join_hint
from tidemark.storage.scratch import store

# Make sketches longer than the bound requires so that a single common phrase doesn't produce a candidate.
_EXTRA_HASHES = 2


@dataclass(frozen=True)
class ContainmentConfig:
    """Match threshold: a document must contain at least `percent`% of an item's `words`-word shingles."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the share must lie from 1 to 100 percent"
            )

    def allowed_misses(self, num_shingles: Column) -> Column:
        return num_shingles - ceil_div(num_shingles * self.percent, 100)


def find_contamination(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Match documents (`doc_id`, `text`) to the benchmark items (`item_id`, `text`) they contain.

    Returns `doc_id`, `item_id` and `containment`, the fraction of the item's shingles found in the document.
    Words are lowercased runs of letters, marks and digits. An item shorter than a shingle must appear in
    full. Texts with no words and rows with a null ID never match. Duplicate IDs produce a single pair with
    the highest containment. Other columns are ignored, texts can be any length, and empty input returns no rows.

    Beware of one- or two-word items: "The" matches nearly every English document.
    """
    texts = docs.select("doc_id", "text").where(col("doc_id").isNotNull())
    item_shingles = store(_shingle_items(items, config), widths=collect_set("width"))
    sketches = store(_build_sketches(item_shingles.rows, config), ceiling=F.max("hash"))
    hashes = _hash_shingles(
        texts, sorted(item_shingles.measures["widths"]) or [config.words]
    )
    filtered_hashes = hashes.where(
        col("hash") <= lit(sketches.measures["ceiling"]).cast("long")
    )
    hits = lookup_join(filtered_hashes, sketches, ["hash"]).groupBy(
        "doc_id", "item", "needed_hits"
    )
    candidates = hits.agg(size(collect_set("hash")).alias("hits")).where(
        col("hits") >= col("needed_hits")
    )

    with_items = lookup_join(
        store(candidates.select("doc_id", "item")).rows, item_shingles, ["item"]
    )
    candidates_by_doc = with_items.groupBy("doc_id", "width").agg(
        collect_list(struct("item_id", "shingles")).alias("items")
    )
    tokenized = compute_once(
        texts.join(with_join_hint(candidates_by_doc), "doc_id"),
        "words",
        _words(col("text")),
    )
    doc_shingles = compute_once(tokenized, "own", _shingles(col("words"), col("width")))
    overlaps = doc_shingles.select("doc_id", "own", inline("items")).select(
        "doc_id",
        "item_id",
        size("shingles").alias("size"),
        size(array_intersect("own", "shingles")).alias("found"),
    )
    matches = overlaps.where(100 * col("found") >= config.percent * col("size"))
    return matches.groupBy("doc_id", "item_id").agg(
        F.max(col("found") / col("size")).alias("containment")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns of `docs`."""
    contaminated_ids = (
        find_contamination(docs, items, config).select("doc_id").distinct()
    )
    return docs.join(with_join_hint(contaminated_ids), "doc_id", "left_anti").select(
        docs["*"]
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _starts(words: Column, width: Column | int) -> Column:
    """Return the zero-based start offset of each shingle, or null if there are too few words."""
    return when(size(words) >= width, sequence(lit(0), size(words) - width))


def _shingles(words: Column, width: Column) -> Column:
    return transform(
        _starts(words, width),
        lambda start: array_join(F.slice(words, start + 1, width), " "),
    )


def _shingle_items(items: DataFrame, config: ContainmentConfig) -> DataFrame:
    """Return one row per distinct item, keyed by `item`, with its distinct `shingles` of `width` words."""
    tokenized = items.select("item_id", _words(col("text")).alias("words")).distinct()
    valid_items = tokenized.where(col("item_id").isNotNull() & (size("words") > 0))
    width = least(size("words"), lit(config.words))
    shingles = array_distinct(_shingles(col("words"), width))
    return valid_items.select(
        xxhash64("item_id", "words").alias("item"),
        "item_id",
        width.alias("width"),
        shingles.alias("shingles"),
    )


def _build_sketches(items: DataFrame, config: ContainmentConfig) -> DataFrame:
    """Return one row per `hash` in each item's sketch, with the number of hashes a document must match."""
    num_shingles = size("shingles").cast("long")
    bucket_max = F.pow(lit(2), ceil(log2(num_shingles))).cast("long")
    sketch_size = least(
        num_shingles, config.allowed_misses(bucket_max) + 1 + _EXTRA_HASHES
    )
    hashes = array_sort(
        transform("shingles", lambda shingle: xxhash64(split(shingle, " ")))
    )
    return items.select(
        "item",
        (sketch_size - config.allowed_misses(num_shingles)).alias("needed_hits"),
        explode(F.slice(hashes, 1, sketch_size.cast("int"))).alias("hash"),
    )


def _hash_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return one hash row per shingle of each width. Hashing after the explode lets Spark use codegen."""
    tokenized = texts.select("doc_id", _words(col("text")).alias("words"))
    words, start = col("words"), col("start")
    exploded = tokenized.select(
        "doc_id", "words", explode(_starts(words, widths[0])).alias("start")
    )
    hashes = [
        when(
            start + width <= size(words),
            xxhash64(*(words[start + offset] for offset in range(width))),
        )
        for width in widths
    ]
    return exploded.select(
        "doc_id",
        (hashes[0] if len(hashes) == 1 else explode(array(*hashes))).alias("hash"),
    )
