"""Search for the causes of revenue discrepancies between finance and the lake.

A candidate explanation describes how finance may have computed its figure. It has up to three parts:

- a set of alternative accounting rules;
- a *selection* of files that finance booked or missed: a single file, a store's files, or all files
  received by a cutoff time;
- a single-file adjustment: one additional file, or one file excluded from the selection.

All candidates are evaluated on per-file totals. The adjustment is found by joining on the residual
left by the first two parts, which avoids a cross join between files.

Only candidates that match to the paisa are accepted, but among millions some match by chance. To
estimate the false match probability, the search counts the nearby gaps, at whole-rupee offsets, that
it could explain at least as simply. If their share exceeds a threshold, the gap stays unexplained.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.amounts import (
    DISCOUNT,
    RETURN,
    REVENUE_TYPES,
    billed_amount,
    has_line_type,
    round_money,
    zero_if_null,
    signed_amount,
    sum_where,
)
from salesmart.functions.calendar import month_label
from salesmart.operators.joins import join_lookup, join_on
from salesmart.revenue.reconcile import TOLERANCE
from salesmart.revenue.restatements import (
    CORRECTION,
    LATE_FILE,
    compute_revenue_effects,
)
from salesmart.schema import LONG, TOTAL
from salesmart.session import get_shuffle_partitions
from salesmart.workspace import materialize

EXPLAINED = "EXPLAINED"
UNEXPLAINED = "UNEXPLAINED"

MISSED_FILE = "missed_file"
# Combinations of file kinds that finance may have booked together.
RECEIVED_KINDS = ((LATE_FILE,), (CORRECTION,), (LATE_FILE, CORRECTION))
STORE_KINDS = (*RECEIVED_KINDS, (MISSED_FILE,))

# Finance may have closed a month before the files for its last days arrived.
EARLY_CLOSES = {
    "last_day_missing": 1,
    "last_two_days_missing": 2,
    "last_three_days_missing": 3,
}
# Rules within a group are mutually exclusive.
RULE_GROUPS = (
    ("returns_left_out", "returns_added_as_sales"),
    ("discounts_left_out", "discounts_signed_as_stored"),
    ("other_types_counted",),
    tuple(EARLY_CLOSES),
)

# Near misses are counted within a band of this many rupees.
BAND_RUPEES = 100
# Accept an explanation only if at most this share of gaps would get an equally simple one by chance.
MAX_FALSE_MATCH_PROBABILITY = 0.03
# Whole-rupee figures rarely give that much evidence, so a looser threshold reports likely matches too.
MAX_FALSE_MATCH_PROBABILITY_WITHOUT_PAISE = 0.33

_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


def explain_gaps(
    loaded: DataFrame,
    incoming: DataFrame,
    finance: DataFrame,
    by: Sequence[str] = ("month",),
) -> DataFrame:
    """Return the simplest explanation of each distinct mismatch, as one row per rule or file.

    ``finance`` holds ``revenue_inr`` at the grain given by ``by``: month, or month and store.
    ``gap`` is finance revenue minus calculated revenue. ``amount`` is a cause's contribution,
    ``unexplained`` is the residual after all causes, and ``chance`` is the estimated false match
    probability. An unexplained mismatch produces one row with a null cause.
    """
    daily_totals = materialize(
        loaded.groupBy("store_id", "source_file", "business_date", "line_type")
        .agg(
            F.sum(signed_amount()).alias("net"),
            F.sum(billed_amount()).alias("billed"),
            F.sum(F.abs(billed_amount())).alias("size"),
        )
        .withColumn("month", month_label())
    )
    mismatches = materialize(_find_mismatches(daily_totals, finance, by))
    file_effects = materialize(
        _compute_file_effects(
            daily_totals, compute_revenue_effects(loaded, incoming), by
        )
    )
    mismatch_key = [*by, "finance_revenue"]
    explanations = _select_simplest_explanations(
        _generate_candidate_explanations(mismatches, file_effects, by), mismatch_key
    )
    results = materialize(
        join_on(mismatches, explanations, mismatch_key, "left", nulls_equal=True)
    )

    is_explained = F.col("chance").isNotNull()
    is_adjustment = F.col("file").eqNullSafe(F.col("extra"))
    file_causes = join_lookup(
        file_effects,
        results.filter(is_explained),
        by,
        where=_selection_contains("file") != is_adjustment,
    )
    rule_causes = results.select(
        "*", F.explode("rule_effects").alias("cause", "amount")
    )
    output_dfs = [
        file_causes.select("*", "file.cause", "file.source_file", "file.amount"),
        rule_causes.filter(F.array_contains("rules", F.col("cause"))),
        results.filter(~is_explained),
    ]
    return reduce(_union_by_name, output_dfs).select(
        *mismatch_key,
        "calculated_revenue",
        "gap",
        F.when(is_explained, EXPLAINED).otherwise(UNEXPLAINED).alias("status"),
        "cause",
        "source_file",
        round_money("amount").alias("amount"),
        round_money(F.when(is_explained, 0).otherwise(F.col("gap"))).alias(
            "unexplained"
        ),
        "chance",
    )


def explain_store_gaps(
    loaded: DataFrame, incoming: DataFrame, postings: DataFrame
) -> DataFrame:
    """Run :func:`explain_gaps` for each store and month in the finance journal or the lake.

    Finance revenue is the sum of the distinct postings, or zero if there are none.
    """
    by = ("month", "store_id")
    trading_days = loaded.select("business_date", "store_id").distinct()
    entries = _union_by_name(
        postings.distinct(), trading_days.withColumn("month", month_label())
    )
    finance_totals = entries.groupBy(*by).agg(
        zero_if_null(F.sum("revenue_inr")).alias("revenue_inr")
    )
    return explain_gaps(loaded, incoming, finance_totals, by)


def _find_mismatches(
    daily_totals: DataFrame, finance: DataFrame, by: Sequence[str]
) -> DataFrame:
    totals = daily_totals.groupBy(*by).agg(
        F.sum("net").cast(TOTAL).alias("exact_revenue"),
        _aggregate_rule_effects().alias("rule_effects"),
    )
    return (
        finance.select(*by, round_money("revenue_inr").alias("finance_revenue"))
        .distinct()
        .join(totals, list(by), "left")
        .withColumn("calculated_revenue", round_money("exact_revenue"))
        .withColumn(
            "gap",
            round_money(F.col("finance_revenue") - zero_if_null("calculated_revenue")),
        )
        .filter(F.isnull("gap") | (F.abs("gap") >= TOLERANCE))
    )


def _aggregate_rule_effects() -> Column:
    """Aggregate daily totals into a map from each rule to its effect on net revenue."""
    net, billed = F.col("net"), F.col("billed")
    effects = {
        "returns_left_out": sum_where(has_line_type(RETURN), -net),
        "returns_added_as_sales": sum_where(has_line_type(RETURN), F.col("size") - net),
        "discounts_left_out": sum_where(has_line_type(DISCOUNT), -net),
        "discounts_signed_as_stored": sum_where(has_line_type(DISCOUNT), billed - net),
        "other_types_counted": sum_where(
            ~has_line_type(*REVENUE_TYPES).eqNullSafe(True), billed
        ),
    }
    days_to_month_end = F.datediff(F.last_day("business_date"), "business_date")
    effects |= {
        rule: sum_where(days_to_month_end < days, -net)
        for rule, days in EARLY_CLOSES.items()
    }
    return F.map_from_arrays(
        F.array(*map(F.lit, effects)),
        F.array(*(effect.cast(TOTAL) for effect in effects.values())),
    )


def _compute_file_effects(
    daily_totals: DataFrame, incoming_effects: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the effect of booking each received file or missing a loaded one, as a ``file`` struct."""
    missed_effects = daily_totals.withColumns(
        {"cause": F.lit(MISSED_FILE), "amount": -F.col("net")}
    )
    file_key = ["source_file", "cause", "store_id"]
    return (
        _union_by_name(
            incoming_effects.withColumn("month", month_label()), missed_effects
        )
        .groupBy("month", *file_key)
        .agg(
            F.sum("amount").cast(TOTAL).alias("amount"),
            F.max("received_at").alias("received_at"),
        )
        .filter(F.col("amount") != 0)
        .select(*by, F.struct("received_at", *file_key, "amount").alias("file"))
    )


def _build_file_selections(file_effects: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build each file ``selection``, in the format :func:`_selection_contains` expects, with its total."""
    flat_effects = file_effects.select("month", "file.*")

    def expand_by_kinds(kinds: Sequence[Sequence[str]]) -> DataFrame:
        exploded = flat_effects.withColumn(
            "causes", F.explode(F.lit(list(map(list, kinds))))
        )
        return exploded.filter(F.array_contains("causes", F.col("cause")))

    total = F.sum("amount").alias("amount")
    running_total = F.sum("amount").over(
        Window.partitionBy(*by, "causes").orderBy("cutoff")
    )
    grouped_by_cutoff = expand_by_kinds(RECEIVED_KINDS).groupBy(
        *by, "causes", F.col("received_at").alias("cutoff")
    )
    selections = [
        flat_effects.withColumn("causes", F.array("cause")),
        expand_by_kinds(STORE_KINDS).groupBy("month", "store_id", "causes").agg(total),
        grouped_by_cutoff.agg(total).withColumn("amount", running_total),
    ]
    selection = F.struct("causes", "store_id", "source_file", "cutoff").alias(
        "selection"
    )
    selection_total = F.col("amount").cast(TOTAL).alias("selected")
    return reduce(_union_by_name, selections).select(*by, selection, selection_total)


def _selection_contains(file_col: str) -> Column:
    """Check whether ``selection`` contains a file. A null store, file or cutoff acts as a wildcard."""
    selection = F.col("selection")
    file_col = F.col(file_col)
    conditions = [
        file_col["store_id"] == selection["store_id"],
        file_col["source_file"] == selection["source_file"],
        file_col["received_at"] <= selection["cutoff"],
    ]
    matches_cause = F.coalesce(
        F.array_contains(selection["causes"], file_col["cause"]), F.lit(False)
    )
    return F.least(matches_cause, *conditions)


def _build_single_file_adjustments(
    file_effects: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the effect of adding or excluding one ``extra`` file, keyed by floor and ceiling in paise.

    A store's files with the same cause and amount are indistinguishable, so only the first and last
    are kept as representatives.
    """
    return (
        file_effects.groupBy(
            *by, F.col("file.store_id").alias("store"), "file.cause", "file.amount"
        )
        .agg(F.array_distinct(F.array(F.min("file"), F.max("file"))).alias("ends"))
        .select(*by, F.explode("ends").alias("extra"))
        .withColumn("is_exception", F.explode(F.lit([False, True])))
        .withColumn("added", F.expr("IF(is_exception, -extra.amount, extra.amount)"))
        .withColumn(
            "paise", F.explode(F.sequence(*_floor_and_ceil_paise(F.col("added"))))
        )
    )


def _floor_and_ceil_paise(amount: Column) -> list[Column]:
    return [
        (round_fn(amount, F.lit(2)) * 100).try_cast(LONG)
        for round_fn in (F.floor, F.ceil)
    ]


def _with_rule_combinations(mismatches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Expand each mismatch into all combinations of nonzero-effect ``rules``, with their revenue."""

    def get_rule_effect(rule: Column) -> Column:
        return F.try_element_at("rule_effects", rule)

    combinations = mismatches.withColumn("rules", F.array().cast("array<string>"))
    for group in RULE_GROUPS:
        rule_options = F.filter(
            F.lit([None, *group]),
            lambda rule: rule.isNull() | (get_rule_effect(rule) != 0),
        )
        combinations = combinations.withColumn("rule", F.explode(rule_options))
        combinations = combinations.withColumn(
            "rules", F.array_compact(F.array_append("rules", F.col("rule")))
        )
    revenue = F.aggregate(
        "rules",
        zero_if_null("exact_revenue"),
        lambda acc, rule: (acc + get_rule_effect(rule)).cast(TOTAL),
    )
    return combinations.select(*by, "finance_revenue", "rules", revenue.alias("guess"))


def _generate_candidate_explanations(
    mismatches: DataFrame, file_effects: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Generate exact matches and whole-rupee near misses, each with its residual in ``miss``."""
    rule_candidates = materialize(_with_rule_combinations(mismatches, by))
    selections = _build_file_selections(file_effects, by).repartition(
        get_shuffle_partitions(file_effects.sparkSession)
    )
    selection_candidates = join_lookup(materialize(selections), rule_candidates, by)
    estimate = F.col("guess")
    finance_revenue = F.col("finance_revenue").cast(TOTAL)
    base_candidates = _union_by_name(
        rule_candidates,
        selection_candidates.withColumn(
            "guess", (estimate + F.col("selected")).cast(TOTAL)
        ),
    )

    def build_join_keys(paise: Column) -> dict[str, Column]:
        return {
            "band": paise - F.pmod(paise, 100 * BAND_RUPEES),
            "odd_paise": F.pmod(paise, 100),
        }

    adjustments = materialize(
        _build_single_file_adjustments(file_effects, by).withColumns(
            build_join_keys(F.col("paise"))
        )
    )
    keyed_candidates = base_candidates.withColumns(
        build_join_keys((round_money(finance_revenue - estimate) * 100).try_cast(LONG))
    )
    is_single_file = F.col("selection.source_file").isNotNull()
    is_ordered_pair = F.struct(
        "selection.source_file", F.col("selection.causes")[0]
    ) < F.struct("extra.source_file", F.col("extra")["cause"])
    is_valid_adjustment = (_selection_contains("extra") == F.col("is_exception")) & (
        ~is_single_file | is_ordered_pair
    )
    adjusted = join_lookup(
        keyed_candidates,
        adjustments,
        [*by, "band", "odd_paise"],
        where=is_valid_adjustment,
    )
    adjusted = adjusted.withColumn(
        "miss", finance_revenue - round_money(estimate + F.col("added"))
    )

    unadjusted = base_candidates.withColumn(
        "miss", finance_revenue - round_money(estimate)
    )
    candidates_in_band = _union_by_name(
        unadjusted.filter(F.abs("miss") < BAND_RUPEES // 2), adjusted
    )
    return candidates_in_band.filter(F.col("miss") % 1 == 0)


def _select_simplest_explanations(
    candidates: DataFrame, mismatch_key: Sequence[str]
) -> DataFrame:
    """Select the exact match with the fewest parts per mismatch, unless a false match is too likely."""
    part_count = F.size("rules") + sum(
        F.isnotnull(name).cast("int") for name in ("selection", "extra")
    )
    # Prefer a single file over a larger selection with the same total.
    sort_key = F.struct(
        part_count, F.isnull("selection.source_file"), "rules", "selection", "extra"
    )
    has_paise = F.col("finance_revenue") % 1 != 0
    max_probability = F.when(has_paise, MAX_FALSE_MATCH_PROBABILITY).otherwise(
        MAX_FALSE_MATCH_PROBABILITY_WITHOUT_PAISE
    )
    complexity_window = Window.partitionBy(*mismatch_key).orderBy("parts")
    return (
        candidates.groupBy(*mismatch_key, "miss")
        .agg(F.min(part_count).alias("parts"), F.min(sort_key).alias("fit"))
        .withColumn(
            "chance",
            F.count_if(F.col("miss") != 0).over(complexity_window) / (BAND_RUPEES - 1),
        )
        .filter((F.col("miss") == 0) & (F.col("chance") <= max_probability))
        .select(*mismatch_key, "fit.rules", "fit.selection", "fit.extra", "chance")
    )
