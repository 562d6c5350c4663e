"""Fill-in-the-middle (FIM): move a span of lines to the end of each text to train a model on infilling.

Split points and output format are derived from a hash of the document id, so results are deterministic
and no text is shuffled. See Bavarian et al., "Efficient training of language models to fill in the middle".
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    length,
    lit,
    octet_length,
    pandas_udf,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from tidemark.llm.content_chunks import ChunkedText, ChunkingConfig, build_chunk_cache

_SPLIT_COLUMNS = ("n", "prefix_end", "middle_end", "chunks", "memo_hits")
_HEX_DIGITS_PER_DRAW = 8


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: `percent` of the texts are transformed, `spm_percent` of those in suffix-first order."""

    seed: int = 0
    percent: int = 100
    spm_percent: int = 50
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("shares lie from 0 to 100 percent")
        # Reject overlapping sentinels: a sentinel and its adjacent text could form another sentinel.
        has_overlap = any(
            left != right
            and left in right
            or any(right.startswith(left[i:]) for i in range(1, len(left)))
            for left, right in product(self.marks, repeat=2)
        )
        if has_overlap or len(set(self.marks)) < len(self.marks):
            raise ValueError(
                "the marks must differ, and none may overlap itself or another"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    chunking_config: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Apply the FIM transform to `docs` (`doc_id`, `text`), adding or replacing `output` and `form`.

    `form` is 'psm' (prefix, suffix, middle), 'spm' or 'plain'. Also adds the line count `n`, the lengths
    `prefix_chars` and `middle_chars` in code points (null if plain), the chunk count `chunks` and the
    chunk cache hit count `memo_hits`. The prefix, middle and suffix may each be empty.

    Null text is treated as empty. Texts that are empty or contain a sentinel stay plain. A null id is
    hashed as an empty string, and rows with the same id get the same random draws. All rows and other
    columns are preserved, and empty input gives an empty result. Time and memory are linear in text length.
    """
    text = coalesce("text", lit(""))
    name = concat(
        lit(f"{config.seed}:"), coalesce(col("doc_id").cast("string"), lit(""))
    )
    hashed_docs = docs.select(
        struct("*").alias("row"), text.alias("text"), sha2(name, 256).alias("hash")
    )
    text, (draw_a, draw_b, fim_draw, spm_draw) = col("text"), map(
        _random_draw, range(4)
    )
    is_plain = (text == "") | (fim_draw % 100 >= config.percent)
    for sentinel in config.marks:
        is_plain |= text.contains(sentinel)
    form = (
        when(is_plain, "plain")
        .when(spm_draw % 100 < config.spm_percent, "spm")
        .otherwise("psm")
    )
    with_offsets = hashed_docs.withColumns(
        {
            "form": form,
            "cuts": _cuts(docs, chunking_config)(text.cast("binary"), draw_a, draw_b),
        }
    )

    def slice_bytes(start: Column, end: Column) -> Column:
        return substring(
            text.cast("binary"), (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    prefix_end = col("cuts.prefix_end")
    middle_end = col("cuts.middle_end")
    spans = {
        "prefix": (lit(0), prefix_end),
        "middle": (prefix_end, middle_end),
        "suffix": (middle_end, octet_length(text)),
    }
    split_docs = with_offsets.withColumns(
        {name: slice_bytes(*bounds) for name, bounds in spans.items()}
    )
    is_fim = col("form") != "plain"
    output_cols = {
        "output": _format_fim_output(config),
        "form": col("form"),
        **{
            f"{name}_chars": when(is_fim, length(name).cast("long"))
            for name in ("prefix", "middle")
        },
        **{name: col("cuts")[name] for name in ("n", "chunks", "memo_hits")},
    }
    row = col("row")
    for name, value in output_cols.items():
        row = row.withField(name, value)
    return split_docs.select(row.alias("row")).select("row.*")


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the `output` of `fill_in_middle`."""
    prefix_mark, suffix_mark, middle_mark = config.marks

    def extract_between(opening: str, closing: str) -> Column:
        return substring_index(substring_index(output, closing, 1), opening, -1)

    middle = substring_index(output, middle_mark, -1)
    return (
        when(
            form == "psm",
            concat(
                extract_between(prefix_mark, suffix_mark),
                middle,
                extract_between(suffix_mark, middle_mark),
            ),
        )
        .when(
            form == "spm",
            concat(
                extract_between(prefix_mark, middle_mark),
                middle,
                extract_between(suffix_mark, prefix_mark),
            ),
        )
        .otherwise(output)
    )


def _random_draw(number: int) -> Column:
    digits = substring("hash", number * _HEX_DIGITS_PER_DRAW + 1, _HEX_DIGITS_PER_DRAW)
    return conv(digits, 16, 10).cast("long")


def _format_fim_output(config: InfillingConfig) -> Column:
    prefix, suffix, middle = (
        concat(lit(sentinel), name)
        for sentinel, name in zip(config.marks, ("prefix", "suffix", "middle"))
    )
    form = col("form")
    return (
        when(form == "psm", concat(prefix, suffix, middle))
        .when(form == "spm", concat(suffix, prefix, middle))
        .otherwise(col("text"))
    )


def _cuts(docs: DataFrame, chunking_config: ChunkingConfig):
    """Build a UDF mapping text bytes and two random draws to the line count, split byte offsets and chunk stats."""
    chunk_cache = docs.sparkSession.sparkContext.broadcast(
        build_chunk_cache(docs, chunking_config)
    )

    def find_split_points(text: bytes, draw_a: int, draw_b: int) -> tuple[int, ...]:
        chunked = ChunkedText(text, chunking_config, chunk_cache.value)
        offsets = sorted(
            chunked.offset_after(draw % (chunked.lines + 1))
            for draw in (draw_a, draw_b)
        )
        return chunked.lines, *offsets, chunked.chunks, chunked.memo_hits

    @pandas_udf(", ".join(f"{name} long" for name in _SPLIT_COLUMNS))
    def split_points_udf(
        batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                map(find_split_points, *batch), columns=list(_SPLIT_COLUMNS)
            )

    # Mark the UDF nondeterministic so the optimiser does not duplicate it for each field read from its result.
    return split_points_udf.asNondeterministic()
