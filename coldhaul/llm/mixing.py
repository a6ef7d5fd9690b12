"""Mix sources to target weights with entropy balancing, using only DataFrame operations.

A document of n tokens is sampled at the rate min(max_copies, exp(tilt * n)). Among all rates that
meet each source's token target, this minimises the KL divergence from taking every document once.
Each source's `tilt` is the Lagrange multiplier of its token constraint, solved with Newton's method
on the convex dual (Hainmueller, "Entropy balancing for causal effects", 2012). As a result,
upsampling repeats long documents most and downsampling drops them first. The rates are then rounded
to integer copy counts that still meet the target.

Only scalars are collected to the driver, so sources can be numerous and heavily skewed.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    asc_nulls_last,
    col,
    collect_list,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from coldhaul.llm.frames import temp_column_name, join_details
from coldhaul.operators.joins import lookup_join
from coldhaul.operators.ranking import with_row_number, running_totals, top_n_per_group
from coldhaul.sources.scratch import materialize

TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 100
# At this tilt the sampling rate underflows to zero even for a one-token document.
MIN_TILT = -1000.0
# Number of documents past a source's cutoff that are considered for topping up to its target.
RESERVE_SIZE = 64


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
) -> DataFrame:
    """Add per-row sampling `rate` and integer `copies`, and per-source `source_size` and `target`.

    A total of `budget` times the corpus size is allocated in proportion to `weights` (`source`,
    `weight`). Each target is capped at `max_copies` times the source size, and the excess is
    redistributed. Copy counts are deterministic for a given input and seed, in any row order.

    Null is treated as a regular source. Rows get zero copies if their source has no positive weight
    or their size is null or non-positive. Rows with the same source, id and size are all counted
    and get the same number of copies, including rows with null ids. Empty input gives empty output.
    Other columns are preserved unless an output column has the same name.
    """
    source = col(source_column).cast("string").alias("source")
    size = greatest(col(size_column).cast("bigint"), lit(0))
    sample_hash = xxhash64(lit(seed), col(id_column), size)
    sampling_units = materialize(
        docs.select(source, size.alias("size"), sample_hash.alias("draw"))
        .groupBy("source", "size", "draw")
        .agg(F.sum("size").alias("tokens"))
    )
    histogram = materialize(
        sampling_units.groupBy("source", "size").agg(F.sum("tokens").alias("tokens"))
    )
    targets = compute_source_targets(histogram, weights, budget, max_copies)
    tilts = solve_tilts(histogram, targets, max_copies)
    plan = materialize(
        _join_on_source(
            tilts, _compute_rounding_cutoffs(sampling_units, tilts, max_copies), "left"
        )
    )

    def build_output_columns(source_plan: Column) -> dict[str, Column]:
        rate = _sampling_rate(source_plan["tilt"], size, max_copies)
        priority = _pareto_priority(rate, sample_hash)
        below_cutoff = source_plan["cut"].isNull() | (priority < source_plan["cut"])
        round_up = (rate > floor(rate)) & (
            below_cutoff | array_contains(source_plan["closers"], sample_hash)
        )
        return {
            "source_size": source_plan["source_size"],
            "target": source_plan["target"],
            "rate": rate,
            "copies": (floor(rate) + round_up.cast("int")).cast("int"),
        }

    return join_details(
        docs,
        struct(source),
        plan.withColumn("key", struct("source")),
        build_output_columns,
    )


def repeat_rows(df: DataFrame, copies_column: str = "copies") -> DataFrame:
    """Repeat each row `copies_column` times, treating null as zero."""
    temp_column = temp_column_name()
    return df.withColumn(
        temp_column, explode(array_repeat(lit(0), copies_column))
    ).drop(temp_column)


def cycling_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign weights by cycling `pattern` over the sources sorted by code point, nulls last."""
    sources = docs.select(col(source_column).cast("string").alias("source")).distinct()
    ranked_sources = with_row_number(sources, [], [asc_nulls_last("source")], "place")
    weights = lit([float(weight) for weight in pattern])
    return ranked_sources.select(
        "source", weights[(col("place") - 1) % len(pattern)].alias("weight")
    )


def compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Return each `source` with its `source_size` and a `target` allocated by water-filling."""
    source_weights = weights.groupBy(col("source").cast("string").alias("source")).agg(
        F.sum(nanvl(col("weight").cast("double"), lit(0.0))).alias("weight")
    )
    source_sizes = histogram.groupBy("source").agg(F.sum("tokens").alias("source_size"))
    sources = materialize(
        _join_on_source(source_sizes, source_weights, "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    max_tokens = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = max_tokens <= col("weight") * level
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_capped, max_tokens).otherwise(0.0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)")))
        next_level = sources.agg(
            try_divide(remaining_budget, uncapped_weight.cast("double"))
        ).first()[0]
        if next_level is None or next_level <= level:
            target = least(max_tokens, col("weight") * level)
            return sources.select("source", "source_size", target.alias("target"))
        level = next_level


def solve_tilts(histogram: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Return `targets` with the `tilt` at which each source's sampling rates meet its target.

    `histogram` holds the total `tokens` per `source` and document `size`. The dual's Hessian is
    diagonal, so one aggregation computes a Newton step for all sources. Steps use the log token
    count and fall back to bisection when the rate cap pushes them outside the bracketing interval.
    """
    max_tilt = math.log(max_copies) + 1
    is_excluded = col("target") <= 0
    is_capped = col("target") >= col("source_size") * max_copies
    state = targets.withColumns(
        {
            "tilt": when(is_excluded, MIN_TILT)
            .when(is_capped, max_tilt)
            .otherwise(0.0),
            "low": lit(MIN_TILT),
            "high": lit(max_tilt),
        }
    )
    state_columns = state.columns
    tilt = col("tilt")
    target = col("target")
    expected_total = col("got")
    expected_tokens = col("tokens") * _sampling_rate(tilt, col("size"), max_copies)
    below_cap = tilt * col("size") <= math.log(max_copies)
    converged = F.abs(expected_total - target) <= TOLERANCE * target
    low = when(expected_total < target, tilt).otherwise(col("low"))
    high = when(expected_total > target, tilt).otherwise(col("high"))
    newton_tilt = tilt + log(try_divide(target, expected_total)) * try_divide(
        expected_total, col("slope")
    )
    next_tilt = when((low < newton_tilt) & (newton_tilt < high), newton_tilt).otherwise(
        (low + high) / 2
    )

    for _ in range(MAX_NEWTON_STEPS):
        state = materialize(
            _join_on_source(histogram, state)
            .groupBy(*state_columns)
            .agg(
                _exact_sum(expected_tokens).alias("got"),
                _exact_sum(when(below_cap, expected_tokens * col("size"))).alias(
                    "slope"
                ),
            )
            .withColumns(
                {
                    "tilt": when(converged, tilt).otherwise(next_tilt),
                    "low": low,
                    "high": high,
                    "done": converged,
                }
            )
        )
        if not state.filter("NOT done").count():
            break
    return state.select(*targets.columns, "tilt")


def _compute_rounding_cutoffs(
    sampling_units: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Return each source's priority cutoff (`cut`) and top-up sample hashes (`closers`).

    Rates are rounded up in priority order until the next document would exceed the target, which
    sets the cutoff. Documents in `closers` are also rounded up. A source is omitted if all its
    fractional rates can be rounded up within the target.
    """
    rate = _sampling_rate(col("tilt"), col("size"), max_copies)
    units_with_tilt = _join_on_source(sampling_units, tilts)
    remaining_budgets = units_with_tilt.groupBy("source").agg(
        (F.round(F.max("target")) - F.sum(floor(rate) * col("tokens"))).alias("room")
    )
    candidates = units_with_tilt.filter(rate > floor(rate)).select(
        "source", "tokens", _pareto_priority(rate, col("draw")).alias("ticket")
    )
    cumulative = _join_on_source(
        running_totals(candidates, ["source"], ["ticket"], ["tokens"]),
        remaining_budgets,
    )
    top_up_candidates = top_n_per_group(
        cumulative.filter("running_tokens > room"),
        ["source"],
        ["ticket"],
        RESERVE_SIZE,
        "n",
    )
    return (
        top_up_candidates.groupBy("source")
        .agg(
            F.min("ticket").alias("cut"),
            F.max(expr("room - running_tokens + tokens")).alias("gap"),
            F.sum("tokens").alias("offered"),
            sort_array(collect_list(struct("tokens", "ticket.draw")), False).alias(
                "reserve"
            ),
        )
        .select("source", "cut", _select_top_up_draws().alias("closers"))
    )


def _select_top_up_draws() -> Column:
    """Greedily select units from `reserve`, largest first, to bring a source nearer its target."""

    def update_selection(acc: Column, unit: Column) -> Column:
        gap = acc["gap"]
        remaining_tokens = acc["offered"] - unit["tokens"]
        is_selected = (unit["tokens"] <= gap) | (
            unit["tokens"] - gap < gap - remaining_tokens
        )
        draws = when(is_selected, array_append(acc["draws"], unit["draw"])).otherwise(
            acc["draws"]
        )
        gap = when(is_selected, gap - unit["tokens"]).otherwise(gap)
        return struct(
            gap.alias("gap"), remaining_tokens.alias("offered"), draws.alias("draws")
        )

    initial_state = struct(
        "gap", "offered", array().cast("array<bigint>").alias("draws")
    )
    return aggregate("reserve", initial_state, update_selection)["draws"]


def _sampling_rate(tilt: Column, size: Column, max_copies: int) -> Column:
    return when(size > 0, least(exp(tilt * size), lit(float(max_copies)))).otherwise(
        0.0
    )


def _pareto_priority(rate: Column, sample_hash: Column) -> Column:
    """Return a sort key that rounds a rate up with probability close to its fractional part.

    This is Pareto sampling (Rosén, "On sampling with probability proportional to size", 1997).
    """
    uniform = shiftrightunsigned(sample_hash, 11) / float(1 << 53)
    fraction = rate - floor(rate)
    odds_ratio = try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)
    return struct(odds_ratio.alias("odds"), sample_hash.alias("draw"))


def _exact_sum(values: Column) -> Column:
    """Sum as decimals so that the result is order-independent and rates are reproducible."""
    return F.sum(values.cast("decimal(38, 9)")).cast("double")


def _join_on_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    return lookup_join(df, sources, ["source"], how, nulls_match=True)
