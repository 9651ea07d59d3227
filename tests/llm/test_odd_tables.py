"""Contract tests for every operator: empty tables, null IDs, duplicate rows and column name collisions."""

import pytest
from pyspark.sql.functions import col, lit

from clickloom.llm.decontamination.overlap import (
    measure_contamination,
    query_benchmark_contamination,
)
from clickloom.llm.dedup.simhash import query_simhash_groups
from clickloom.llm.licenses.scan import query_license_scan, scan_licenses
from clickloom.llm.quality.classifier import fit_on_source, query_quality_classifier
from clickloom.llm.quality.rules import evaluate_quality, query_quality_rules
from clickloom.llm.tokens.byte_bpe import RANK_FILE, ByteBpe, query_byte_bpe
from clickloom.llm.tokens.counts import TOKENIZER_FILE, count_tokens, query_token_counts
from clickloom.llm.tokens.vocabularies import vocabulary_path
from clickloom.llm.url_filter import query_url_filter
from clickloom.llm.warc.archive import query_warc_round_trip
from tests.comparing import assert_rows_equal
from tests.llm.samples import table

QUERIES = [
    query_license_scan,
    query_simhash_groups,
    query_benchmark_contamination,
    query_warc_round_trip,
    query_url_filter,
    query_byte_bpe,
    query_quality_rules,
    query_quality_classifier,
    query_token_counts,
]
COLUMN_TRANSFORMS = {
    "licenses": lambda docs, _: scan_licenses(docs),
    "contamination": lambda docs, _: measure_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "rules": lambda docs, _: evaluate_quality(docs),
    "classifier": lambda docs, source: fit_on_source(docs.sparkSession, source).score(
        docs
    ),
    "encoding": lambda docs, _: ByteBpe(
        docs.sparkSession, vocabulary_path(RANK_FILE)
    ).encode(docs, offsets=True),
    "counts": lambda docs, _: count_tokens(docs, vocabulary_path(TOKENIZER_FILE)),
}


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_all_null_rows_are_not_dropped(spark, null_corpus, query):
    assert len(query(spark, null_corpus).collect()) == 3


@pytest.fixture(scope="module")
def damaged_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("damaged")
    # Deliberately invalid UTF-8, ending in a truncated multi-byte character.
    invalid_utf8 = lit(
        b"http://a.com/\xff some \x80\x80 words\n\xed\xa0\x80 \xe2\x82"
    ).cast("string")
    id_columns = [
        col("id").alias(name) for name in ("doc_id", "page_id", "item_id", "quality")
    ]
    df = spark.range(3).select(
        *id_columns, *[invalid_utf8.alias(name) for name in ("text", "url", "html")]
    )
    for name in ("documents", "labels", "benchmark", "pages"):
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_invalid_utf8_does_not_fail_query(spark, damaged_corpus, query):
    assert query(spark, damaged_corpus).toArrow().num_rows == 3


@pytest.mark.parametrize("name", COLUMN_TRANSFORMS)
def test_output_columns_overwrite_only_same_named_columns(spark, null_corpus, name):
    docs = table(
        spark,
        "doc_id bigint, text string",
        [(1, "Released under the MIT License."), (None, None)] * 2,
    )
    expected_df = COLUMN_TRANSFORMS[name](docs, null_corpus)
    added_cols = expected_df.columns[2:]
    unrelated_cols = ["a.b", "document", *(f"_{column}" for column in added_cols)]
    input_df = docs.withColumns(
        {
            column: lit("mine")
            for column in [*map(str.upper, added_cols), *unrelated_cols]
        }
    )
    result_df = COLUMN_TRANSFORMS[name](input_df, null_corpus)
    assert sorted(result_df.columns) == sorted(expected_df.columns + unrelated_cols)
    assert_rows_equal(result_df.select(expected_df.columns), expected_df)
    assert set(result_df.drop(*expected_df.columns).first()) == {"mine"}
