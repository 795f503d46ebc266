"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum size, in 64-bit words, of the Bloom filter that `split_by_bloom_filter` broadcasts.
_SUMMARY_WORDS = 1 << 19


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `lookup`, which has few rows per key.

    Spark broadcasts `lookup` if it is small enough. Otherwise adaptive query execution splits
    skewed partitions, but only if the join does not share its shuffle with an adjacent operator,
    such as an aggregation on the same key. A null-safe comparison uses a different partitioning
    from those, so it guarantees the split. It also means that null keys match each other.
    """
    return _join_null_safe(df, lookup, keys, how, condition).drop(
        *map(_right_key_alias, keys)
    )


def anti_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Run a left anti join that shuffles only the rows that may match. Scans `df` twice.

    Join keys are hashed, so they must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    unmatched, candidates = split_by_bloom_filter(
        df, key_hash, lookup.select(key_hash.alias("_digest"))
    )
    return unmatched.union(
        lookup_join(candidates, lookup, keys, "left_anti", condition)
    )


def matched(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Run a left semi join, returning the rows that `anti_join` drops. Scans `df` only once."""
    key_hash = F.xxhash64(*keys)
    _, candidates = split_by_bloom_filter(
        df, key_hash, lookup.select(key_hash.alias("_digest"))
    )
    return lookup_join(candidates, lookup, keys, "left_semi", condition)


def split_by_bloom_filter(
    df: DataFrame, key_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose 64-bit `key_hash` is definitely not in `hashes`, and the rest.

    Neither part is shuffled. Each hash sets three bits in a Bloom filter of bounded size, and a row
    cannot match unless all its bits are set. Beyond about ten million hashes the filter saturates
    and the false positive rate rises.
    """
    word_idx, mask = _bloom_filter_bits(hashes[0])
    bloom_filter = hashes.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_idx, mask = _bloom_filter_bits(key_hash)
    may_match = (word_idx == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask)
    unmatched, candidates = (
        df.join(F.broadcast(bloom_filter), may_match, how)
        for how in ("left_anti", "left_semi")
    )
    return unmatched, candidates


def left_join_children(
    parents: DataFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `parents` to `children`: a row per child, plus a null-padded row if there are none.

    In a plain left join, Spark can neither broadcast the parents nor split one parent's children.
    It can do both in an inner join, and finding unmatched parents needs only distinct child keys.
    """
    unmatched = parents.join(children.select(*keys).distinct(), list(keys), "left_anti")
    return lookup_join(children, parents, keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def diff_tables(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ between two tables, with the rows as structs `old`, `new`.

    The struct is null on the side that lacks the key. Key and value comparisons are null-safe.
    """
    row = F.struct(*old.columns)
    before = old.select(*keys, row.alias("old"))
    after = new.select(*keys, row.alias("new"))
    changed = _join_null_safe(before, after, keys, "full").filter(
        ~F.equal_null("old", "new")
    )
    return changed.select(
        *[F.coalesce(key, _right_key_alias(key)).alias(key) for key in keys],
        "old",
        "new",
    )


def _join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    key_matches = [F.equal_null(key, _right_key_alias(key)) for key in keys]
    renamed = right.withColumnsRenamed({key: _right_key_alias(key) for key in keys})
    return left.join(
        renamed, key_matches if condition is None else [*key_matches, condition], how
    )


def _bloom_filter_bits(key_hash: Column) -> tuple[Column, Column]:
    positions = [
        F.shiftrightunsigned(key_hash, shift).cast("int") % 64 for shift in (40, 46, 52)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return F.pmod(key_hash, F.lit(_SUMMARY_WORDS)), mask


def _right_key_alias(key: str) -> str:
    return f"_right_{key}"
