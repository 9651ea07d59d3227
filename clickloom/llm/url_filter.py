"""Allow or block URLs against any number of host and path rules, using only DataFrame functions.

Each URL is expanded into the lookup expressions a rule could match: a host suffix followed by a path prefix.
Expressions are equi-joined to rules on the first four bytes of their SHA-256, and matches are verified against the
full digest. Only suffix and prefix lengths that occur in the rules are generated.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    inline,
    left,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    unhex,
)

from clickloom.llm.columns import (
    ascii_lower,
    nested_literal,
    or_empty,
    unique_column_name,
    with_struct_fields,
)
from clickloom.llm.tables import read_table
from clickloom.operators import joins
from clickloom.operators.joins import size_aware_join, estimate_hash_table_bytes
from clickloom.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# (verdict, host, path)
SAMPLE_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
PREFIX_BYTES = 4
_RULE_OVERHEAD_BYTES = 160


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of (verdict, host, path) rules."""
    records = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    rules_array = nested_literal(
        records, "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rules_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the best matching `rule` (e.g. 'net/es/') and its `verdict`.

    The host runs from the first '://' to the next '/', '?' or '#' and is ASCII-lowercased. The path continues to
    the next '?' or '#'. Both are empty if the URL is null or has no '://'. Nothing else is normalised, so a port
    is part of the host.

    A row of `rules` (`verdict`, `host`, `path`) matches its host and all subdomains when its path is a prefix of
    the URL path. The longest rule wins; ties go to the longer host, then to a block. If no rule matches, `rule` is
    null and the verdict is `default`. A null rule path matches every path. Rules with no host, an unknown verdict
    or a non-empty path that does not start with '/' are ignored.
    """
    rules = _clean_rules(rules)
    path_lengths, rules_bytes = _compute_rule_stats(rules)
    max_labels = max(path_lengths, default=1)
    max_path_length = max(map(max, path_lengths.values()), default=0)

    # Truncate URLs to the part any rule can match and deduplicate, so each key is evaluated once. The matched keys
    # are usually few enough to broadcast, which avoids shuffling the pages.
    key_col = unique_column_name(pages, "stem")
    parsed_df = with_struct_fields(
        pages, _parse_host_and_path(or_empty("url"), "://")
    ).withColumn(
        key_col,
        concat(
            substring_index("host", ".", -max_labels),
            left("path", lit(max_path_length)),
        ),
    )
    url_keys = with_struct_fields(
        parsed_df.select(key_col).distinct(), _parse_host_and_path(col(key_col), "^")
    )
    probes = url_keys.select(
        key_col, explode(_lookup_expressions(path_lengths)).alias("expression")
    )
    best_matches = (
        _match_rules(probes, rules, rules_bytes)
        .groupBy(key_col)
        .agg(F.max("ranked").alias("best"))
    )
    verdicts = materialize(best_matches.select(key_col, "best.rule", "best.verdict"))

    # A rule is never longer than the key it matches, so twice the key estimate covers both.
    joined_df = size_aware_join(
        parsed_df.drop("rule", "verdict"),
        verdicts,
        2 * estimate_hash_table_bytes(verdicts, key_col),
        [key_col],
        "left",
    )
    return joined_df.withColumn("verdict", coalesce("verdict", lit(default))).drop(
        key_col
    )


def _parse_host_and_path(text: Column, prefix_pattern: str) -> Column:
    host, path = (
        regexp_extract(text, f"{prefix_pattern}([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return struct(ascii_lower(host).alias("host"), path.alias("path"))


def _clean_rules(rules: DataFrame) -> DataFrame:
    normalized_df = rules.select(
        "verdict",
        ascii_lower(col("host")).alias("host"),
        or_empty("path").alias("path"),
    )
    is_valid = col("host").rlike(r"\A[^/?#]+\z") & col("path").rlike(r"\A(/|\z)")
    return normalized_df.where(col("verdict").isin(ALLOW, BLOCK) & is_valid)


def _compute_rule_stats(rules: DataFrame) -> tuple[dict[int, list[int]], int]:
    """Return the distinct path lengths per host label count, and the rules' estimated hash table size in bytes."""
    stats_df = rules.groupBy(size(split("host", r"\.")).alias("labels")).agg(
        sort_array(collect_set(F.length("path"))).alias("lengths"),
        F.sum(octet_length(concat("host", "path")) + _RULE_OVERHEAD_BYTES).alias(
            "size"
        ),
    )
    rows = stats_df.collect()
    return {row.labels: row.lengths for row in rows}, sum(row.size for row in rows)


def _match_rules(probes: DataFrame, rules: DataFrame, rules_bytes: int) -> DataFrame:
    """Return probes whose `expression` equals a rule, adding that rule as `ranked` (the highest takes precedence)."""
    rule_expression = concat("host", "path")
    # 'block' sorts after 'allow', so it wins ties.
    ranked_rule = struct(
        F.length(rule_expression),
        F.length("host"),
        "verdict",
        rule_expression.alias("rule"),
    )
    by_digest = rules.groupBy(_digest(rule_expression).alias("digest")).agg(
        F.max(ranked_rule).alias("ranked")
    )
    by_prefix = by_digest.groupBy(_hash_prefix()).agg(
        collect_list(struct("digest", "ranked")).alias("candidates")
    )

    hashed_probes = probes.withColumn("digest", _digest(col("expression"))).select(
        "*", _hash_prefix()
    )
    exact_match = get(
        F.filter("candidates", lambda candidate: candidate["digest"] == col("digest")),
        0,
    )
    # AQE splits a skewed prefix, such as that of 'com/', only if the other side of the join is not an aggregate.
    by_prefix = (
        broadcast(by_prefix)
        if rules_bytes <= joins.MAX_BROADCAST_BYTES
        else materialize(by_prefix)
    )
    candidates = hashed_probes.join(by_prefix, "prefix")
    return candidates.withColumn("ranked", exact_match["ranked"]).where(
        "ranked IS NOT NULL"
    )


def _lookup_expressions(path_lengths: dict[int, list[int]]) -> Column:
    def build_expressions(label_count: int) -> Column:
        lengths = F.filter(
            nested_literal(path_lengths[label_count], "array<int>"),
            lambda length: length <= F.length("path"),
        )
        suffix = substring_index("host", ".", -label_count)
        return transform(lengths, lambda length: concat(suffix, left("path", length)))

    return concat(array().cast("array<string>"), *map(build_expressions, path_lengths))


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _hash_prefix() -> Column:
    return substring("digest", 1, PREFIX_BYTES).alias("prefix")


def query_url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `SAMPLE_RULES` to every page URL and return the verdicts."""
    verdicts = apply_url_rules(
        read_table(spark, sf_dir, "pages"), create_rule_table(spark, SAMPLE_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")
