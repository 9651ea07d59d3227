"""Exact similarity join on Levenshtein distance without a cross join.

If two strings are at most k edits apart and one is split into k + 1 segments, some segment appears unchanged at
nearly the same position in the other (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). That alone is not selective
enough for a site's URLs, which share a prefix. Strings in an oversized bucket therefore have their common prefix
and suffix stripped, and the remainder is segmented again until every bucket is small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_position,
    call_function,
    col,
    count_if,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    reverse,
    struct,
    when,
    xxhash64,
    zip_with,
)

from clickloom.operators.joins import skew_join, union_all
from clickloom.scratch import materialize
from clickloom.session import shuffle_partitions

MAX_PAIRS_PER_BUCKET = 50_000


def similar_pairs(
    probes: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Return every (`probe`, `candidate`, `distance`) within `max_distance`, with the candidate's other columns.

    Both inputs must have a unique, non-null `text` column. Distances are measured in code points.
    """
    return _pairs_with_duplicates(probes, candidates, max_distance).distinct()


def nearest_neighbors(
    probes: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Return each probe's nearest non-identical match within `max_distance`, breaking ties by lowest `rank`, then text.

    The number of matches multiplies with each extra edit, so larger distances are tried only for unmatched probes.
    Partial aggregation keeps each task's best pair per probe, so the other pairs are never shuffled.
    """
    matches = []
    for distance in range(1, max_distance + 1):
        if matches:
            probes = materialize(
                probes.join(
                    matches[-1].selectExpr("probe AS text"), "text", "left_anti"
                )
            )
        pairs = _pairs_with_duplicates(probes, candidates, distance).where(
            "probe != candidate"
        )
        best = pairs.groupBy("probe").agg(
            F.min(struct("rank", "candidate")).alias("best")
        )
        matches.append(
            materialize(best.select("probe", "best.*", lit(distance).alias("distance")))
        )
    return union_all(matches)


def _pairs_with_duplicates(
    probes: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    # `growth` is the candidate's length minus the probe's. Each probe is replicated for every length it can match.
    entries = (
        probes.select("text", lit(True).alias("is_probe"))
        .unionByName(
            candidates.withColumn("is_probe", lit(False)), allowMissingColumns=True
        )
        .withColumn("parity", _character_parity(col("text")))
        .withColumn("growth", explode(_offsets(max_distance)))
        .withColumns(
            {"rest": col("text"), "bucket": xxhash64(length("text") + col("growth"))}
        )
    )
    finalized = []
    while True:
        entries = materialize(entries)
        buckets = materialize(_shared_buckets(entries, max_distance))
        bucketed = skew_join(entries, buckets, ["bucket"])
        finalized.append(bucketed.where("NOT is_crowded"))
        if buckets.where("is_crowded").isEmpty():
            return _verified_pairs(
                union_all(finalized), candidates.columns, max_distance
            )
        trimmed = expr("substr(rest, prefix + 1, length(rest) - prefix - suffix)")
        entries = _cut(
            bucketed.where("is_crowded").withColumn("rest", trimmed), max_distance
        ).select(*entries.columns)


def _shared_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    """Return buckets with both probes and candidates, plus common `prefix` and `suffix` lengths if oversized."""
    remainder = col("rest")
    pair_count = count_if("is_probe").cast("double") * count_if(~col("is_probe"))
    # Candidates that differ in at most `max_distance` characters are true neighbours, so splitting would not help.
    is_oversized = (pair_count > MAX_PAIRS_PER_BUCKET) & (
        F.max(length(remainder) + col("growth")) > max_distance
    )

    def common_prefix_length(text: Column) -> Column:
        char_matches = zip_with(
            _characters(F.min(text)),
            _characters(F.max(text)),
            lambda a, b: a.eqNullSafe(b),
        )
        return when(
            is_oversized,
            array_position(array_append(char_matches, False), False).cast("int") - 1,
        )

    return (
        entries.groupBy("bucket")
        .agg(
            pair_count.alias("pairs"),
            is_oversized.alias("is_crowded"),
            F.min(length(remainder)).alias("shortest"),
            common_prefix_length(remainder).alias("prefix"),
            common_prefix_length(reverse(remainder)).alias("suffix"),
        )
        .where("pairs > 0")
        .selectExpr(
            "bucket",
            "is_crowded",
            "prefix",
            "least(suffix, shortest - prefix) AS suffix",
        )
    )


def _cut(entries: DataFrame, max_distance: int) -> DataFrame:
    """Assign each entry to one sub-bucket per segment that it could share with a match."""
    num_segments = max_distance + 1
    sub_bucket_columns = {
        "bucket": expr("xxhash64(bucket, part, substr(rest, head + 1, tail - head))"),
        "rest": expr("left(rest, head) || substr(rest, tail + 1)"),
    }
    return (
        entries.withColumn("part", explode(lit(list(range(num_segments)))))
        .withColumn("shift", explode(_offsets(max_distance)))
        # For at least one shared segment, the edits on each side do not outnumber the segments on that side.
        .where(f"abs(shift) <= part AND abs(growth + shift) <= {max_distance} - part")
        .withColumn(
            "head",
            expr(f"int((length(rest) + growth) * part DIV {num_segments}) + shift"),
        )
        .withColumn(
            "tail",
            expr(
                f"int((length(rest) + growth) * (part + 1) DIV {num_segments}) + shift"
            ),
        )
        .where("head >= 0 AND tail <= length(rest)")
        .withColumns(sub_bucket_columns)
    )


def _verified_pairs(
    entries: DataFrame, candidate_columns: list[str], max_distance: int
) -> DataFrame:
    # Cost depends on the number of pairs, not input size, so fix the partition count to prevent AQE coalescing.
    entries = entries.repartition(shuffle_partitions(entries.sparkSession), "bucket")
    probes = entries.where("is_probe").selectExpr(
        "bucket", "text AS probe", "parity AS probe_parity"
    )
    candidates = entries.where("NOT is_probe").select(
        "bucket", "parity", *candidate_columns
    )
    return (
        probes.join(
            candidates.withColumnRenamed("text", "candidate").hint("merge"), "bucket"
        )
        # An edit flips at most two parity bits, which prunes most pairs far more cheaply than computing the distance.
        .where(f"bit_count(parity ^ probe_parity) <= {2 * max_distance}")
        .withColumn("distance", levenshtein("probe", "candidate", max_distance))
        .where("distance >= 0")
        .drop("bucket", "parity", "probe_parity")
    )


def _offsets(max_distance: int) -> Column:
    """Return the position offsets that edits can cause in a probe, or [0] for a candidate."""
    return when(
        col("is_probe"), lit(list(range(-max_distance, max_distance + 1)))
    ).otherwise(lit([0]))


def _characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _character_parity(text: Column) -> Column:
    """Return a 64-bit mask with one bit per character class, set if the class occurs an odd number of times."""

    def toggle_bit(mask: Column, character: Column) -> Column:
        return mask.bitwiseXOR(
            call_function("shiftleft", expr("1L"), F.ascii(character))
        )

    return aggregate(_characters(text), expr("0L"), toggle_bit)
