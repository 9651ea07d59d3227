import pytest
from pyspark.sql.functions import col, lit, size

import corpus_pipeline
from clickloom.llm.decontamination.overlap import measure_contamination
from clickloom.llm.dedup.simhash import near_duplicate_groups
from clickloom.llm.quality.classifier import fit_on_source
from clickloom.llm.quality.rules import evaluate_quality
from clickloom.llm.tables import read_table
from clickloom.scratch import materialize
from corpus_pipeline import STAGES
from tests.comparing import assert_rows_equal
from tests.llm.samples import read_rows, sha256, table

FILTERS = dict(STAGES[:-1])
REFERENCE_FILTERS = {
    "quality_rules": lambda spark, docs, source: evaluate_quality(docs).where("kept"),
    "quality_classifier": lambda spark, docs, source: fit_on_source(spark, source)
    .score(docs)
    .where("predicted = 1"),
    "simhash_near_dedup": lambda spark, docs, source: near_duplicate_groups(docs).where(
        "doc_id = component_id"
    ),
    "benchmark_decontamination": lambda spark, docs, source: measure_contamination(
        docs, read_table(spark, source, "benchmark")
    ).where("NOT contaminated"),
}


@pytest.mark.parametrize("name", FILTERS)
def test_stage_matches_reference_filter(spark, corpus, name):
    docs = read_table(spark, corpus, "documents")
    filtered_df = materialize(FILTERS[name](spark, docs, corpus))
    assert 0.7 * docs.count() < filtered_df.count() < docs.count()
    assert_rows_equal(
        filtered_df,
        docs.join(REFERENCE_FILTERS[name](spark, docs, corpus), "doc_id", "semi"),
    )


@pytest.mark.parametrize("name", FILTERS)
def test_stage_preserves_clean_document_and_extra_columns(spark, corpus, texts, name):
    clean_texts = [
        texts[row["doc_id"]]
        for row in read_rows(corpus, "labels")
        if row["quality"] == 1
    ]
    docs = table(
        spark, "doc_id bigint, text string", [(None, max(clean_texts, key=len))]
    )
    extra_cols = [
        "kept",
        "n_words",
        "score",
        "predicted",
        "fingerprint",
        "matches",
        "contaminated",
        "document",
        "a.b",
    ]
    docs = docs.withColumns({column: lit("mine") for column in extra_cols})
    assert_rows_equal(FILTERS[name](spark, docs, corpus), docs)


def test_failed_run_resumes_and_applies_all_stages(
    spark, corpus, texts, tmp_path, monkeypatch
):
    def inject_stage_failures(indices: range) -> None:
        stages = [
            (name, (lambda *_: 1 / 0) if i in indices else stage)
            for i, (name, stage) in enumerate(STAGES)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    inject_stage_failures(range(2, 5))
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, corpus, str(tmp_path))
    inject_stage_failures(range(2))
    corpus_pipeline.main(["--source", corpus, "--work", str(tmp_path)])
    inject_stage_failures(range(5))
    result_df = corpus_pipeline.run(spark, corpus, str(tmp_path))

    docs = read_table(spark, corpus, "documents")
    for reference_filter in REFERENCE_FILTERS.values():
        docs = materialize(
            docs.join(reference_filter(spark, docs, corpus), "doc_id", "semi")
        )
    expected = [
        (row.doc_id, sha256(texts[row.doc_id]), True)
        for row in docs.select("doc_id").collect()
    ]
    assert_rows_equal(
        result_df.select(
            "doc_id", "decoded_sha256", size("token_ids") == col("n_tokens")
        ),
        expected,
    )


@pytest.mark.parametrize("source_name", ["empty_corpus", "null_corpus"])
def test_source_without_text_returns_no_rows(spark, request, source_name):
    assert (
        corpus_pipeline.run(spark, request.getfixturevalue(source_name)).collect() == []
    )
