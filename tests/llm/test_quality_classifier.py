import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from clickloom.llm.quality import classifier
from clickloom.llm.quality.classifier import (
    QualityClassifier,
    is_held_out,
    query_quality_classifier,
)
from clickloom.llm.quality.ftrl import Ftrl
from clickloom.llm.quality.ngrams import INTERCEPT, STUTTER, hashed_ngrams
from clickloom.llm.tables import read_table
from tests.comparing import assert_rows_equal, to_records
from tests.llm.samples import column, documents, read_rows, table

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize("source_name", ["corpus", "large_shop_source"])
def test_held_out_recall_meets_per_class_thresholds(spark, request, source_name):
    source = request.getfixturevalue(source_name)
    predictions = {
        row["doc_id"]: row
        for row in to_records(query_quality_classifier(spark, source))
    }
    assert len(predictions) == len(read_rows(source, "documents"))
    for doc_id, row in predictions.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1
        assert row["predicted"] == (row["score"] >= 0.3)
    for label, min_recall in [(1, 0.99), (0, 0.9)]:
        class_rows = [
            predictions[row["doc_id"]]
            for row in read_rows(source, "labels")
            if row["quality"] == label
        ]
        assert (
            np.mean(
                [row["predicted"] == label for row in class_rows if row["held_out"]]
            )
            >= min_recall
        )


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(classifier, "DOCUMENTS_PER_SHARD", 60)
    docs = read_table(spark, corpus, "documents")
    labels = read_table(spark, corpus, "labels")
    flipped_df = labels.withColumn(
        "quality", when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    )
    model = QualityClassifier.fit(docs, labels, max_documents=200)
    refit_model = QualityClassifier.fit(
        docs.union(docs).repartition(5), flipped_df.repartition(3), max_documents=200
    )
    assert model.weights.any()
    np.testing.assert_allclose(model.weights, refit_model.weights, rtol=1e-6)


def test_score_depends_on_word_order_and_end_of_long_text(spark):
    docs = documents(spark, ["dog bites man", "man bites dog"] * 40)
    model = QualityClassifier.fit(
        docs, table(spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(80)])
    )
    padding = " ".join(map(str, range(5_000)))
    test_texts = [
        "dog bites man",
        "man bites dog",
        f"{padding} dog bites man",
        f"{padding} man bites dog",
    ]
    low, high, padded_low, padded_high = column(
        model.score(documents(spark, test_texts)), "score"
    )
    assert low < 0.1 and high > 0.9 and padded_low < padded_high
    rows = [(None, test_texts[1], "mine"), (1, test_texts[0], "mine")]
    assert_rows_equal(
        model.drop_rejected(
            table(spark, "doc_id bigint, text string, score string", rows)
        ),
        rows[:1],
    )


@pytest.mark.parametrize("labels", [[], [(None, 1), (1, None), (2, 7), (99, 0)]])
def test_scores_default_to_one_half_without_valid_labels(spark, labels):
    docs = documents(spark, [None, "", "some words"])
    scored_df = QualityClassifier.fit(docs, table(spark, LABEL_SCHEMA, labels)).score(
        docs
    )
    assert_rows_equal(scored_df.select("score", "predicted"), [(0.5, 1)] * 3)


def test_feature_vectors_are_l2_normalized_and_batch_independent():
    texts = ["Go go go, now!", None, "", "now", "Go go go, now!"]
    vectors = hashed_ngrams(pa.array(texts))
    features, values = (
        np.split(flat, vectors.bounds[1:-1])
        for flat in (vectors.features, vectors.values)
    )
    assert [len(row) for row in features] == [11, 1, 1, 2, 11]
    assert features[0].tolist() == features[4].tolist() and features[0][
        :2
    ].tolist() == [INTERCEPT, STUTTER]
    assert [round(float(row[1:] @ row[1:]), 5) for row in values] == [1, 0, 0, 1, 1]


def test_two_ftrl_updates_match_hand_computed_values():
    optimizer = Ftrl(alpha=1, beta=1, l1=0.2, l2=0, epochs=2)
    z, n = optimizer.learn([(np.array([0, 2]), np.array([1, 0.1]), 1)], 3)
    # The first-step gradients are -0.5 and -0.05, giving weights of 0.3 / 1.5 and 0 (zeroed by the L1 penalty).
    gradient = 1 / (1 + np.exp(-0.2)) - 1
    sum_of_squares = 0.25 + gradient**2
    np.testing.assert_allclose(n, [sum_of_squares, 0, sum_of_squares / 100])
    np.testing.assert_allclose(
        z,
        [gradient - 0.5 - (sum_of_squares**0.5 - 0.5) * 0.2, 0, (gradient - 0.5) / 10],
    )
