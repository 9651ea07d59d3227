"""Skew-aware joins and group aggregates that avoid sending a hot key to a single task.

Adaptive query execution (AQE) splits a skewed join only if neither side is an aggregate on the join key, and it
never splits a window. Hot keys are therefore detected up front and processed separately.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    desc,
    expr,
    lit,
    octet_length,
    xxhash64,
)

from clickloom.scratch import materialize
from clickloom.session import temporary_settings

MIN_HOT_ROWS = 25_000
MAX_HOT_KEYS = 4_096
MAX_BROADCAST_BYTES = 16 << 20
SCREEN_WORDS = 1 << 19
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a table's most frequent keys.

    Any other key has fewer than `MIN_HOT_ROWS` rows or less than 1 / `MAX_HOT_KEYS` of the table. The choice of
    hot keys affects only how work is distributed, never the result.
    """

    hashes: tuple[int, ...] = ()

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        row_count: int | None = None,
        min_rows: int = 0,
    ) -> "HotKeys":
        """Detect hot keys, skipping the scan if the upper bound `row_count` is too small for any key to be hot.

        Callers for which hot keys are expensive to handle can raise the threshold with `min_rows`.
        """
        min_rows = max(min_rows, MIN_HOT_ROWS)
        if row_count is not None and row_count < min_rows:
            return cls()
        counts = (
            rows.groupBy(xxhash64(*keys).alias("hash"))
            .count()
            .where(col("count") >= min_rows)
        )
        return cls(
            tuple(
                row.hash
                for row in counts.orderBy(desc("count"), "hash")
                .limit(MAX_HOT_KEYS)
                .collect()
            )
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contain(self, keys: Sequence[str]) -> Column:
        """Return a predicate matching rows with a hot key. The key types must match those passed to `find`."""
        if not self.hashes:
            return lit(False)
        return expr(
            f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{value}L' for value in self.hashes)})"
        )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a skew-aware inner, left, semi or anti join to `lookup`, which has at most one row per key.

    Rows with a hot key avoid the shuffle: their lookup rows, at most `MAX_HOT_KEYS`, are broadcast instead.
    """
    hot = HotKeys.find(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(keys), how)
    is_hot = hot.contain(keys)
    # Equal values of different types hash differently, so cast the lookup keys to the types used in `rows`.
    hot_lookup = lookup.where(
        hot.contain(
            [f"try_cast({key} AS {dtype})" for key, dtype in rows.select(*keys).dtypes]
        )
    )
    hot_joined = rows.where(is_hot).join(broadcast(hot_lookup), list(keys), how)
    return rows.where(~is_hot).join(lookup, list(keys), how).unionByName(hot_joined)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], hot: HotKeys | None = None, **aggs: Column
) -> DataFrame:
    """Add group aggregates to every row, like a window partitioned by `keys`. Null keys form a group.

    If `hot` is given and empty, the input is read once, so it needs no checkpoint and keeps its partitioning.
    """
    if hot is None or hot:
        rows = materialize(rows)
    hot = HotKeys.find(rows, keys) if hot is None else hot
    window = Window.partitionBy(*keys)
    windowed = rows.where(~hot.contain(keys)).withColumns(
        {name: agg.over(window) for name, agg in aggs.items()}
    )
    if not hot:
        return windowed
    hot_rows = rows.where(hot.contain(keys))
    hot_totals = hot_rows.groupBy(*keys).agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    return windowed.unionByName(join_null_safe(hot_rows, broadcast(hot_totals), keys))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join on identically named keys using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def estimate_hash_table_bytes(rows: DataFrame, column: str) -> int:
    """Estimate the size in bytes of a hash table of one string column. Return 0 for empty input."""
    return rows.agg(F.sum(octet_length(column) + _ROW_OVERHEAD_BYTES)).first()[0] or 0


def size_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    lookup_bytes: int,
    keys: Sequence[str],
    how: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Use a broadcast join if the measured size of `lookup` allows it; otherwise fall back to `skew_join`."""
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(keys), how)
    return skew_join(rows, lookup, keys, how, hot)


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], eager: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those whose key may be in `lookup` and those whose key is not.

    The lookup keys are broadcast as a null-safe Bloom filter of at most `SCREEN_WORDS` words. Beyond a few
    million keys the false positive rate climbs, but there are never false negatives.
    With `eager`, the filter is built once up front instead of in every job that reads either output.
    """
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        # Equal values of different types hash differently, so treat every row as a possible match.
        return rows, rows.limit(0)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod({key_hash}, {SCREEN_WORDS})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bitwise_not(bit_or(mask)).alias("_unset")
    )
    bloom_filter = broadcast(materialize(bloom_filter) if eager else bloom_filter)
    might_contain = (word_index == col("_word")) & (mask.bitwiseAND(col("_unset")) == 0)
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def bloom_filtered_join(
    rows: DataFrame, lookup: DataFrame, lookup_bytes: int, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a semi or anti `size_aware_join` for wide rows, shuffling only Bloom filter matches if `lookup` is large."""
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(keys), how)
    candidates, unmatched = split_by_bloom_filter(rows, lookup, keys, eager=True)
    joined = skew_join(candidates, lookup, keys, how)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def prepartition_for_joins(
    lookup: DataFrame, lookup_bytes: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition a lookup table that is too large to broadcast, so later joins on `keys` do not shuffle it again."""
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return lookup
    # A checkpoint preserves its partitioning only when AQE is disabled.
    with temporary_settings(
        lookup.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ):
        return materialize(lookup.repartition(*keys))


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, parts)
