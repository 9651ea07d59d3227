"""Score document quality with logistic regression over hashed word n-grams.

Training partitions a bounded sample of the labelled documents into shards, runs one FTRL task per shard, and sums
the learner states. The fixed-size model is broadcast, and each document's score is a sparse dot product computed
without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, lit, pmod, xxhash64

from clickloom.llm.batches import BATCH_BYTES, bounded_slices, map_batches, struct_array
from clickloom.llm.columns import (
    or_empty,
    pack_documents,
    unpack_documents,
    with_struct_fields,
)
from clickloom.llm.quality.ftrl import Ftrl, sigmoid
from clickloom.llm.quality.ngrams import FEATURE_COUNT, hashed_ngrams
from clickloom.llm.tables import read_documents, read_table
from clickloom.scratch import cached

THRESHOLD = 0.3
MAX_TRAINING_DOCUMENTS = 16_000
DOCUMENTS_PER_SHARD = 2_000
_FOLDS = 5


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set excluded from training; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % _FOLDS).eqNullSafe(0)


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression model with one weight for each of the `FEATURE_COUNT` hashed features."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_documents: int = MAX_TRAINING_DOCUMENTS,
        learner: Ftrl = Ftrl(),
    ) -> "QualityClassifier":
        """Train on at most `max_documents` labelled documents outside the holdout set, sampled by id hash.

        Labels other than 0 and 1, and labels with no matching document, are ignored. Rows are deduplicated by id,
        using the mean label and the lexicographically smallest text. With no training examples, every score is 0.5.
        The model does not depend on how the tables are partitioned.
        """
        train_labels = labels.where(
            col(label_col).isin(0, 1) & col("doc_id").isNotNull() & ~is_held_out()
        )
        targets = train_labels.groupBy("doc_id").agg(avg(label_col).alias("target"))
        matched_targets = targets.join(documents.select("doc_id").distinct(), "doc_id")
        with cached(
            matched_targets.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
        ) as sample:
            n_shards = max(1, math.ceil(sample.count() / DOCUMENTS_PER_SHARD))
            examples = (
                documents.select("doc_id", "text")
                .join(broadcast(sample), "doc_id")
                .groupBy(xxhash64("doc_id", lit("order")).alias("place"), "target")
                .agg(F.min(or_empty("text")).alias("text"))
            )
            # Partition explicitly, or adaptive query execution would coalesce these small shards into one task.
            sharded = examples.withColumn(
                "shard", pmod("place", n_shards).cast("int")
            ).repartitionById(n_shards, "shard")
            states = sharded.mapInArrow(
                partial(_train_partition, learner=learner),
                "feature bigint, z double, curvature double",
            )
            merged = (
                states.groupBy("feature").agg(F.sum("z"), F.sum("curvature")).toArrow()
            )

        features, z, curvature = (column.to_numpy() for column in merged.columns)
        weights = np.zeros(FEATURE_COUNT, np.float32)
        weights[features] = learner.leader(z, curvature)
        return cls(weights)

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add `score`, the probability of label 1 given only `text`, and `predicted`, the thresholded label.

        `predicted` is 1 if `score >= threshold` and 0 otherwise. A null or empty text gets the intercept-only score.
        """
        weights = documents.sparkSession.sparkContext.broadcast(self.weights)

        def score_batch(texts: pa.Array) -> pa.Array:
            return struct_array(score=sigmoid(hashed_ngrams(texts).dot(weights.value)))

        scored = with_struct_fields(
            documents, map_batches("text", score_batch, "score double")
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def drop_rejected(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows of `documents` that score at least `threshold`, unchanged."""
        return unpack_documents(
            self.score(pack_documents(documents), threshold).where(
                col("predicted") == 1
            )
        )


def _train_partition(
    batches: Iterator[pa.RecordBatch], learner: Ftrl
) -> Iterator[pa.RecordBatch]:
    sort_keys, targets, vectors = [], [], []
    for batch in batches:
        sort_keys += batch["place"].to_pylist()
        targets += batch["target"].to_pylist()
        for rows in map(hashed_ngrams, bounded_slices(batch["text"], BATCH_BYTES)):
            vectors += [
                (rows.features[start:end], rows.values[start:end])
                for start, end in pairwise(rows.bounds)
            ]
    z, n = learner.learn(
        [(*vectors[row], targets[row]) for row in np.argsort(sort_keys)], FEATURE_COUNT
    )
    seen_features = np.flatnonzero(n)
    yield pa.record_batch(
        {
            "feature": seen_features,
            "z": z[seen_features],
            "curvature": learner.curvature(n[seen_features]),
        }
    )


def fit_on_source(spark: SparkSession, sf_dir: str) -> QualityClassifier:
    """Train a classifier on the `documents` and `labels` tables in a source directory."""
    return QualityClassifier.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )


def query_quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = fit_on_source(spark, sf_dir).score(read_documents(spark, sf_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
