"""Mixing overlapping sources to target weights by minimum-cost flow.

Document sizes are aggregated by *pattern*, the set of sources a document belongs to. A flow over
those totals allocates each pattern's tokens to its sources, and seeded sampling selects the
documents. The selection reduces to a few thresholds per pattern, so the text is never shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokemart.functions.columns import prevent_inlining, zero_if_null
from spokemart.llm.corpus import LONG_MAX, WORD_PATTERN, store, unwrap_rows, wrap_rows
from spokemart.llm.quotas import Source, compute_capped_targets, allocate_tokens

Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# Maximum total length of all distinct patterns, which limits the data collected and broadcast.
MAX_PLAN_CHARS = 4_000_000

# Each pattern's draws are ranked in 2^12 separate ranges, so a large source causes no task skew.
_RANGE_SHIFT = 63 - 12

# A pattern's documents are ordered by `draw` (a seeded hash) and repeated each epoch. Its sources
# get consecutive slices, or shares, each ending after `epochs` full epochs plus `gap` tokens.
_SHARES_SCHEMA = (
    "pattern string, turn int, is_last boolean, source string, source_size long, target double, "
    "epochs int, gap long"
)
_PICKS_TYPE = "array<struct<after: long, through: long, largest: long>>"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    sources: Column | None = None,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size`, number of `copies` in the mix, and per-source breakdown (`uses`).

    `sources` is an array of the sources a document belongs to, by default just its `source`. `size`
    defaults to its word count. `weights` maps each source to its weight, or is a function that
    builds that mapping from the sources, sorted by code point with null last. The token budget,
    `share` times the total document size, is split among the sources by `compute_capped_targets`,
    and no document is sampled more than `max_epochs` times. `uses` holds the `source`,
    `source_size`, `target` and `copies` for each of the document's sources; each copy counts
    towards one source only.

    Documents are never split, so a source can miss its target by about one document per set of
    sources. The mix is deterministic for a given seed, regardless of partitioning.

    Null is a valid source, but a null or empty array of sources yields no copies, and neither does
    null or blank text. Duplicate rows each count, and those with the same id and text are sampled
    together. Ids may be null. The three result columns overwrite input columns of the same name.
    Empty input returns an empty result.
    """
    sources = F.array("source") if sources is None else sources
    size = F.regexp_count("text", F.lit(WORD_PATTERN)) if size is None else size
    source_set = F.array_sort(
        F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
    )
    wrapped = wrap_rows(
        docs,
        F.to_json(source_set).alias("pattern"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1).alias(
            "draw"
        ),
        prevent_inlining(F.greatest(size.cast("long"), F.lit(0))).alias("size"),
    )
    draws = store(
        wrapped.groupBy("pattern", "draw").agg(
            F.sum("size").alias("tokens"), F.max("size").alias("size")
        )
    )
    shares = _allocate_shares(draws, weights, share, max_epochs)
    shares = _pick_documents(draws.filter(F.col("tokens") > 0), shares)

    share_struct = F.struct(
        "turn", "source", "source_size", "target", "epochs", "picks"
    )
    plans = shares.groupBy("pattern").agg(
        F.sort_array(F.collect_list(share_struct)).alias("shares")
    )
    planned = wrapped.join(F.broadcast(plans), "pattern", "left")
    planned = planned.withColumn("reached", F.transform("shares", _cumulative_copies))

    def build_source_usage(source_share: Column, index: Column) -> Column:
        copies = F.get("reached", index) - zero_if_null(F.get("reached", index - 1))
        return source_share.dropFields("turn", "epochs", "picks").withField(
            "copies", copies
        )

    uses = F.coalesce(F.transform("shares", build_source_usage), F.array())
    return unwrap_rows(
        planned,
        size=F.col("size"),
        copies=zero_if_null(F.array_max("reached")),
        uses=uses,
    )


def build_mix(
    docs: DataFrame,
    weights: Weights,
    sources: Column | None = None,
    size: Column | None = None,
    **options: float,
) -> DataFrame:
    """Return each row once per copy assigned by `plan_mix`, with all its columns unchanged."""
    sources = F.array("source") if sources is None else sources
    plan_columns = [
        sources.alias("sources"),
        *([] if size is None else [size.alias("size")]),
    ]
    wrapped = wrap_rows(docs, F.col("doc_id"), F.col("text"), *plan_columns)
    size = None if size is None else F.col("size")
    planned = plan_mix(wrapped, weights, F.col("sources"), size, **options)
    return unwrap_rows(
        planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _allocate_shares(
    draws: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Solve the minimum-cost flow and return where each source's share of each pattern ends."""
    totals = store(draws.groupBy("pattern").agg(F.sum("tokens")))
    if totals.agg(zero_if_null(F.sum(F.length("pattern")))).first()[0] > MAX_PLAN_CHARS:
        raise ValueError(
            "There are too many sets of sources to plan on. Use coarser sources."
        )
    pattern_totals = sorted(totals.collect())
    sizes = {
        tuple(json.loads(pattern_json)): tokens
        for pattern_json, tokens in pattern_totals
    }
    source_sizes = Counter()
    for pattern, tokens in sizes.items():
        source_sizes.update(dict.fromkeys(pattern, tokens))
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )
    targets = compute_capped_targets(
        source_sizes, weights, share * sum(sizes.values()), max_epochs
    )
    flow = allocate_tokens(
        sizes, {source: round(x) for source, x in targets.items()}, max_epochs
    )
    rows = [
        (
            pattern_json,
            index,
            source == pattern[-1],
            source,
            source_sizes[source],
            targets[source],
        )
        + divmod(end, tokens or 1)
        for (pattern_json, tokens), pattern in zip(pattern_totals, sizes)
        for index, (source, end) in enumerate(
            zip(pattern, accumulate(flow[pattern].values()))
        )
    ]
    return draws.sparkSession.createDataFrame(rows, _SHARES_SCHEMA).coalesce(1)


def _pick_documents(draws: DataFrame, shares: DataFrame) -> DataFrame:
    """Fill each share's token budget (`gap`) with `picks`: draw ranges with a document size limit.

    Documents are selected in draw order until one does not fit. A pattern's last share then
    continues with documents that are small enough, and finally adds the one that most reduces the
    remaining error, if any.
    """
    shares = store(
        shares.withColumns({"after": F.lit(-1), "picks": F.array().cast(_PICKS_TYPE)})
    )
    shares = _pick_run(draws, shares.withColumn("largest", F.lit(LONG_MAX)))
    shares = _pick_run(
        draws, shares.withColumn("largest", F.when(F.col("is_last"), F.col("gap")))
    )

    abs_error = F.abs(F.col("gap") - F.col("tokens"))
    best_fit = (
        _remaining_draws(draws, shares.filter("is_last"))
        .filter(abs_error < F.col("gap"))
        .groupBy("pattern", "turn")
        .agg(F.min(F.struct(abs_error, "draw"))["draw"].alias("through"))
    )
    final_shares = shares.join(F.broadcast(best_fit), ["pattern", "turn"], "left")
    final_shares = final_shares.withColumns(
        {"after": F.col("through") - 1, "largest": F.lit(LONG_MAX)}
    )
    return store(final_shares.withColumn("picks", _append_pick()))


def _pick_run(draws: DataFrame, shares: DataFrame) -> DataFrame:
    """Assign each share its next draws of size at most `largest`, while they fit in its `gap`."""
    keys = ["pattern", "turn"]
    eligible = _remaining_draws(draws, shares).filter(F.col("size") <= F.col("largest"))
    eligible = eligible.withColumn("range", F.shiftright("draw", _RANGE_SHIFT))
    tokens = F.col("tokens")

    range_totals = eligible.groupBy(*keys, "gap", "range").agg(
        F.sum(tokens).alias("tokens")
    )
    range_budget = (
        F.col("gap")
        + tokens
        - F.sum(tokens).over(Window.partitionBy(*keys).orderBy("range"))
    )
    last_range = (
        range_totals.withColumn("room", range_budget)
        .filter(F.col("room") > 0)
        .groupBy(*keys)
        .agg(F.max("range").alias("range"), F.min("room").alias("room"))
    )
    remaining_budget = F.col("room") - F.sum(tokens).over(
        Window.partitionBy(*keys).orderBy("draw")
    )
    fits = F.col("left") >= 0
    cutoffs = (
        eligible.join(F.broadcast(last_range), [*keys, "range"])
        .withColumn("left", remaining_budget)
        .groupBy(*keys)
        .agg(
            F.coalesce(F.min(F.when(~fits, F.col("draw") - 1)), F.max("draw")).alias(
                "through"
            ),
            F.min(F.when(fits, F.col("left")).otherwise(F.col("room"))).alias("left"),
        )
    )
    updates = {
        "picks": _append_pick(),
        "after": F.coalesce("through", "after"),
        "gap": F.coalesce("left", "gap"),
    }
    updated_shares = shares.join(F.broadcast(cutoffs), keys, "left").withColumns(
        updates
    )
    return store(updated_shares.drop("through", "left"))


def _remaining_draws(draws: DataFrame, shares: DataFrame) -> DataFrame:
    return draws.join(F.broadcast(shares), "pattern").filter(
        F.col("draw") > F.col("after")
    )


def _append_pick() -> Column:
    pick = F.array(F.struct("after", "through", "largest")).cast(_PICKS_TYPE)
    return F.when(F.col("through").isNull(), F.col("picks")).otherwise(
        F.concat("picks", pick)
    )


def _cumulative_copies(share: Column) -> Column:
    """Count the copies of the row's document in this share and all preceding shares."""

    def contains_document(pick: Column) -> Column:
        in_range = (F.col("draw") > pick["after"]) & (F.col("draw") <= pick["through"])
        return in_range & (F.col("size") <= pick["largest"])

    copies = share["epochs"] + F.exists(share["picks"], contains_document).cast("int")
    return F.when(F.col("size") > 0, copies).otherwise(0)
