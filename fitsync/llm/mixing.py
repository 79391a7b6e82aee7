"""Mix sources to their target weights using Pareto order sampling.

See Rosén, "On sampling with probability proportional to size" (1997).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from fitsync.llm.batches import row_key, temp_column_name, with_text_metrics
from fitsync.llm.sampling import uniform
from fitsync.llm.storage import stored, workspace
from fitsync.llm.words import WordSpans
from fitsync.operators.ordered import OrderedGroups

# Sizes within a class differ by less than 20%, and a source has at most 125 classes.
_SIZE_CLASSES_PER_DOUBLING = 4

# Size class for documents that cannot be sampled. It is allocated first, so its word shortfall
# carries over to the other classes.
_UNSAMPLED_SIZE_CLASS = 999


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    priority: Column | str = "size",
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document so every ``source`` approximates its target.

    The total budget, ``budget`` times the corpus word count, is split across sources by their
    ``weight`` in ``weights``. Each target is capped at ``max_copies`` times the source size, and
    the excess is redistributed to the other sources. Every document first gets as many whole
    copies as fit its source's target. A stratified sample then gets one extra copy: each size class
    of the source has a quota, precomputed to meet the word target, which is filled by the documents
    with the lowest ratio of random odds to inclusion odds. Within a class, inclusion probability
    is proportional to ``priority``, which defaults to the word count.

    Adds ``size`` (word count), ``source_size``, ``target``, ``copies`` and ``taken`` (word count
    across all copies). A null source is treated as a separate source. A source without a positive
    weight gets no copies, and multiple weights for a source are summed. A document with no words,
    or with a null or non-positive priority, gets only the whole copies. Sampling is deterministic
    given id, text and ``seed``. Rows with the same id and text tie; if they exceed the remaining
    quota, only enough of them to fill it are sampled.
    """
    sized_df = with_text_metrics(
        docs, lambda texts: {"size": WordSpans.of(texts).per_text}, "size long"
    )
    unit = _sampling_unit(
        col(priority) if isinstance(priority, str) else priority, seed
    )
    with workspace(docs.sparkSession) as materialize:
        units = materialize(sized_df.select(unit.alias("unit"), "size"))
        strata = materialize(_aggregate_strata(units))
        sources = materialize(_join_source_weights(strata, weights))
        quotas = materialize(
            _allocate_quotas(strata, _with_targets(sources, budget, max_copies))
        )
        plans = stored(_with_cutoffs(quotas, units))

    unit_col = temp_column_name()
    plan_col = temp_column_name()
    sampled_col = temp_column_name()
    joined_df = sized_df.withColumn(unit_col, unit).join(
        plans.select(struct("*").alias(plan_col)),
        col(unit_col)["stratum"] == col(plan_col)["stratum"],
    )
    copies = (col(plan_col)["whole_copies"] + col(sampled_col).cast("int")).cast("int")
    return (
        _with_sample_flag(joined_df, plans, unit_col, plan_col, sampled_col)
        .withColumns(
            {
                "source_size": col(plan_col)["source_size"],
                "target": col(plan_col)["target"],
                "copies": copies,
                "taken": copies * col("size"),
            }
        )
        .drop(unit_col, plan_col, sampled_col)
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index."""
    selected_df = mixed_df.filter(col("copies") > 0)
    return selected_df.withColumn("copy", explode(sequence(lit(1), "copies")))


def _source_join_key() -> Column:
    """Return a null-safe join key for the source; structs compare equal even with null fields."""
    return struct("source").alias("origin")


def _sampling_unit(priority: Column, seed: int) -> Column:
    is_eligible = (col("size") > 0) & (priority > 0)
    size_class = when(is_eligible, floor(_SIZE_CLASSES_PER_DOUBLING * log2("size")))
    return struct(
        struct(
            _source_join_key(),
            size_class.otherwise(_UNSAMPLED_SIZE_CLASS).alias("size_class"),
        ).alias("stratum"),
        when(is_eligible, priority.cast("double")).alias("priority"),
        uniform(row_key(), lit(seed)).alias("draw"),
    )


def _aggregate_strata(units: DataFrame) -> DataFrame:
    return units.groupBy("unit.stratum").agg(
        count("*").alias("documents"),
        F.sum("size").alias("words"),
        # Sum as decimal: unlike a sum of doubles, the result does not depend on row order.
        F.sum(col("unit.priority").cast("decimal(28,9)"))
        .cast("double")
        .alias("priority"),
    )


def _join_source_weights(strata: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = strata.groupBy("stratum.origin").agg(
        F.sum("words").alias("source_size")
    )
    positive_weights = weights.filter("weight > 0").groupBy(_source_join_key())
    source_weights = positive_weights.agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return source_sizes.join(source_weights, "origin", "left").fillna({"weight": 0.0})


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    Raises the words per unit of weight until the uncapped sources use up the remaining budget.
    """
    weight = col("weight")
    cap = max_copies * col("source_size")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            budget * F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            words_per_weight = math.inf
        if not uncapped_weight or num_capped <= prev_num_capped:
            target = when(weight > 0, least(weight * words_per_weight, cap)).otherwise(
                0.0
            )
            return sources.withColumn("target", target)
        words_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _allocate_quotas(strata: DataFrame, sources: DataFrame) -> DataFrame:
    """Allocate a quota to each size class, longest first, carrying the rounding error forward."""
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))

    def allocate(acc: Column, stratum: Column) -> Column:
        target_words = (
            acc["owed"] + (sampling_rate - floor(sampling_rate)) * stratum["words"]
        )
        mean_size = stratum["words"] / stratum["documents"]
        raw_quota = when(
            stratum["size_class"] != _UNSAMPLED_SIZE_CLASS,
            F.round(target_words / mean_size),
        ).otherwise(0)
        quota = least(greatest(raw_quota, lit(0)), stratum["documents"]).cast("long")
        return build_state(
            target_words - quota * mean_size, array_append(acc["places"], quota)
        )

    def build_state(carry: Column, quotas: Column) -> Column:
        return struct(carry.alias("owed"), quotas.alias("places"))

    stratum_stats = struct(
        "stratum.size_class", "stratum", "documents", "words", "priority"
    )
    size_classes = sort_array(collect_list(stratum_stats), asc=False).alias("classes")
    by_source = (
        strata.groupBy("stratum.origin").agg(size_classes).join(sources, "origin")
    )
    initial_state = build_state(lit(0.0), array().cast("array<long>"))
    return (
        by_source.withColumn(
            "places", aggregate("classes", initial_state, allocate)["places"]
        )
        .select("source_size", "target", inline(arrays_zip("classes", "places")))
        .select(
            "classes.stratum", "classes.priority", "source_size", "target", "places"
        )
        .withColumn("whole_copies", floor(sampling_rate))
    )


def _with_cutoffs(quotas: DataFrame, units: DataFrame) -> DataFrame:
    """Add the Pareto rank of each stratum's last sampled document, to avoid sorting the texts."""
    plans = quotas.filter("places > 0").select("stratum", struct("*").alias("plan"))
    candidates = units.join(plans, col("unit.stratum") == col("stratum"))
    rank = _pareto_rank(col("unit"), col("plan")).alias("rank")
    candidates = candidates.select("stratum", "plan.places", rank)
    ranked_df = OrderedGroups.of(candidates, ["stratum"], ["rank"]).numbered("position")
    tie_groups = ranked_df.groupBy("stratum", "places", "rank").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    cutoffs = tie_groups.filter("places BETWEEN first AND last").selectExpr(
        "stratum",
        "rank AS cutoff",
        "IF(places < last, places - first + 1, NULL) AS tied_places",
    )
    return quotas.join(cutoffs, "stratum", "left")


def _with_sample_flag(
    df: DataFrame, plans: DataFrame, unit_col: str, plan_col: str, sampled_col: str
) -> DataFrame:
    """Flag the sampled rows. Only ties that exceed the remaining quota need row numbers."""
    rank = _pareto_rank(col(unit_col), col(plan_col))
    cutoff = col(plan_col)["cutoff"]
    df = df.withColumn(sampled_col, (rank <= cutoff).eqNullSafe(True))
    if plans.filter("tied_places IS NOT NULL").isEmpty():
        return df
    tie_quota = col(plan_col)["tied_places"]
    is_tied = tie_quota.isNotNull() & rank.eqNullSafe(cutoff)
    tied_df = OrderedGroups.of(
        df.filter(is_tied), [plan_col], [col(unit_col)["draw"]]
    ).numbered(sampled_col)
    return df.filter(~is_tied).unionByName(
        tied_df.withColumn(sampled_col, col(sampled_col) <= tie_quota)
    )


def _pareto_rank(unit: Column, plan: Column) -> Column:
    """Return the ratio of random odds to inclusion odds, which is 0 when inclusion is certain."""
    inclusion_prob = least(
        try_divide(plan["places"] * unit["priority"], plan["priority"]), lit(1)
    )
    return try_divide(
        unit["draw"] * (1 - inclusion_prob), (1 - unit["draw"]) * inclusion_prob
    )
