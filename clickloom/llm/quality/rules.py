"""Filter out documents that are too short, repetitive, or mostly boilerplate.

A conditional random field labels each line as content or boilerplate. It uses neighbouring lines as context, so the
same short sentence is content within prose but boilerplate within a menu. Evaluation requires no shuffle, and each
result depends only on the text and the model.
"""

from functools import cache, partial
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from clickloom.llm.batches import (
    bounds_from_lengths,
    list_array,
    map_batches,
    segment_ids,
    segment_sums,
    struct_array,
)
from clickloom.llm.columns import pack_documents, unpack_documents, with_struct_fields
from clickloom.llm.quality.crf import ChainCrf
from clickloom.llm.quality.lines import Lines
from clickloom.llm.tables import read_documents

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
MAX_TRAINING_PAGES = 2_000
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FIELDS = (
    "".join(f"{name} bigint, " for name in _COUNTS)
    + "content_share double, boilerplate_lines array<bigint>"
)


def fit_line_model(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> ChainCrf:
    """Train the line model on at most `max_pages` rows of `text` and `boilerplate_lines` (zero-based line numbers)."""
    labelled = pages.select("text", "boilerplate_lines").dropna()
    sample = (
        labelled.orderBy(xxhash64("text", "boilerplate_lines"))
        .limit(max_pages)
        .collect()
    )
    return _fit_crf(
        [page.text for page in sample], [set(page.boilerplate_lines) for page in sample]
    )


@cache
def default_line_model() -> ChainCrf:
    """Return the line model trained on the bundled `labelled_pages.txt`."""
    examples = (
        resources.files(__package__)
        .joinpath("labelled_pages.txt")
        .read_text(encoding="utf-8")
    )
    pages = [page.splitlines() for page in examples.split("\n\n")[1:]]
    texts = ["\n".join(line[2:] for line in page) for page in pages]
    return _fit_crf(
        texts,
        [
            {line_no for line_no, line in enumerate(page) if line[0] == "-"}
            for page in pages
        ],
    )


def _fit_crf(texts: list[str], boilerplate: list[set[int]]) -> ChainCrf:
    lines = Lines.of(pa.array(texts, pa.string()))
    is_content = [
        line_no not in boilerplate[page]
        for page, line_no in zip(segment_ids(lines.bounds), lines.numbers)
    ]
    return ChainCrf.fit(lines.features, np.array(is_content, np.int64), lines.bounds)


def evaluate_quality(
    documents: DataFrame,
    model: ChainCrf | None = None,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Add statistics and quality flags for `text`. Words are split on ASCII whitespace and lines on line feeds.

    * `n_words`: word count. `word_chars`: code points in words. `n_symbols`: characters from `#*$%&|<>`.
    * `n_dup_lines`: non-blank lines that duplicate an earlier line.
    * `n_repeat_words`: words in any trigram that occurs more than once.
    * `boilerplate_lines`: zero-based line numbers. `content_share`: fraction of `word_chars` in the other lines.
    * `base_failed`: fewer than `min_words` words, or more than `max_repeat_percent` of them repeated.
    * `kept`: not `base_failed`, and `content_share` is at least `min_content_share`.

    All statistics are zero for a null or blank text.
    """
    compute_stats = partial(_compute_text_stats, model=model or default_line_model())
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_struct_fields(
        documents, map_batches("text", compute_stats, _FIELDS)
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("content_share") >= min_content_share),
        }
    )


def _compute_text_stats(texts: pa.Array, model: ChainCrf) -> pa.Array:
    lines = Lines.of(texts)
    is_content = model.decode(lines.features, lines.bounds)
    totals = {name: segment_sums(lines.counts[name], lines.bounds) for name in _COUNTS}
    content_chars = segment_sums(lines.counts["word_chars"] * is_content, lines.bounds)
    return struct_array(
        **totals,
        content_share=content_chars / np.maximum(totals["word_chars"], 1),
        boilerplate_lines=list_array(
            lines.numbers[~is_content], bounds_from_lengths(~is_content)[lines.bounds]
        ),
    )


def drop_low_quality(documents: DataFrame, model: ChainCrf | None = None) -> DataFrame:
    """Return the rows of `documents` that pass `evaluate_quality`, unchanged."""
    return unpack_documents(
        evaluate_quality(pack_documents(documents), model).where("kept")
    )


def query_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules."""
    evaluated = evaluate_quality(read_documents(spark, sf_dir))
    return evaluated.select("doc_id", *_COUNTS, "base_failed", "kept", "content_share")
