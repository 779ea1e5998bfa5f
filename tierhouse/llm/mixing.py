"""Mix sources to target weights using Pareto order sampling.

Based on Rosén, "On sampling with probability proportional to size", 1997. Each source first contributes
as many full copies as fit in its target. To fill the remainder, each document is ranked by the odds
of a uniform random number divided by its inclusion odds, and the lowest ranks are selected until the
sample reaches its fixed size, measured in words.

Only a narrow table of ranks is sorted. Documents are compared with a per-source cutoff and are not shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column
from tierhouse.llm.frames import pack_columns, unpack_columns
from tierhouse.operators.joins import equi_join, lookup_join
from tierhouse.operators.ordering import with_row_numbers, with_running_total
from tierhouse.sources.scratch import StagingArea, materialize


def word_count(text: Column) -> Column:
    """Count the words delimited by spaces, tabs and line breaks. Return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def assign_round_robin_weights(
    docs_df: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Return each `source` with a `weight`, cycling through `weights` over sources in code point order, null last."""
    sources_df = docs_df.select(column(source).alias("source")).distinct()
    numbered_df = with_row_numbers(sources_df, [F.asc_nulls_last("source")], "number")
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered_df.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def mix_sources(
    docs_df: DataFrame,
    weights_df: DataFrame,
    size: Column,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    odds: Column | None = None,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add each document's `size` and `copies` in the mix, and its source's `source_size` and `target`.

    The budget, `share` times the total size, is allocated to sources by `weights_df` (`source`, `weight`).
    Each target is capped at `max_copies` times the source size, and the excess is redistributed to the other
    sources by weight. A source's sample is within half a document of its target.

    `odds` gives a document's inclusion odds relative to others in its source, such as a quality score.
    The default is the inverse square root of the size, so that a word budget covers more distinct
    documents. Null or non-positive odds rank last.

    Null is treated as a regular source, and a source without a positive weight is not sampled. A document
    with a null or zero size gets no copies. Duplicate rows and ids, including null ids, count separately.
    The same rows and `seed` give the same mix regardless of partitioning. Empty input gives empty output,
    and input columns named like any of the four added columns are replaced.
    """
    packed_df = pack_columns(
        docs_df,
        id=column(doc_id),
        source=column(source),
        size=F.greatest(size.cast("bigint"), F.lit(0)),
        odds=F.lit(None) if odds is None else odds,
    )
    inclusion_odds = (
        F.pow(F.greatest("size", F.lit(1)), -0.5) if odds is None else F.col("odds")
    )
    packed_df = packed_df.withColumn(
        "rank",
        _pareto_rank(F.xxhash64(F.lit(seed), "id", "source", "size"), inclusion_odds),
    )

    with StagingArea(docs_df.sparkSession) as staging:
        rank_totals_df = packed_df.groupBy("source", "rank").agg(
            F.count("*").alias("tied"), F.sum("size").alias("words")
        )
        rank_totals_df = staging.store(rank_totals_df)
        sources_df = staging.store(_aggregate_source_sizes(rank_totals_df, weights_df))
        cutoffs_df = materialize(
            _compute_sampling_cutoffs(
                rank_totals_df, _with_target_sizes(sources_df, share, max_copies)
            )
        )

    docs_with_cutoffs_df = lookup_join(
        packed_df, cutoffs_df, ["source"], "left", nulls_match=True
    )
    copies = F.col("whole") + F.coalesce(F.col("sampled"), F.lit(False)).cast("int")
    return unpack_columns(
        _with_sampled(docs_with_cutoffs_df, cutoffs_df),
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=F.when(F.col("size") > 0, copies).otherwise(0),
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row of a `mix_sources` result `copies` times."""
    return unpack_columns(
        pack_columns(
            mixed_df, copy=F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        )
    )


def _pareto_rank(row_hash: Column, inclusion_odds: Column) -> Column:
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2**52
    return (
        uniform
        / (1 - uniform)
        / F.greatest(inclusion_odds.cast("double"), F.lit(1e-200))
    )


def _aggregate_source_sizes(
    rank_totals_df: DataFrame, weights_df: DataFrame
) -> DataFrame:
    sizes_df = rank_totals_df.groupBy("source").agg(F.sum("words").alias("source_size"))
    source_weights_df = weights_df.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    joined_df = equi_join(
        sizes_df, source_weights_df, ["source"], "left", nulls_match=True
    )
    return joined_df.withColumn("weight", F.greatest("weight", F.lit(0.0)))


def _with_target_sizes(
    sources_df: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add each source's `target`, raising the words per unit of weight until no more sources reach their cap."""
    weight = F.col("weight")
    size_cap = F.col("source_size") * float(max_copies)
    words_per_weight, previous_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= size_cap
        total_size, capped_size, uncapped_weight, num_capped = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, size_cap)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or num_capped <= previous_num_capped:
            return sources_df.withColumn(
                "target", F.least(weight * words_per_weight, size_cap)
            )
        words_per_weight = (total_size * share - (capped_size or 0)) / uncapped_weight
        previous_num_capped = num_capped


def _compute_sampling_cutoffs(
    rank_totals_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Compute each source's number of full copies (`whole`) and cutoff rank (`cut`).

    `tied` counts the rows at the cutoff rank, and `let_in` is how many of them to sample.
    """
    source_size = F.col("source_size")
    words = F.col("words")
    full_copies = F.coalesce(
        F.floor(F.try_divide("target", source_size)), F.lit(0)
    ).cast("int")
    targets_df = targets_df.withColumn("whole", full_copies).withColumn(
        "quota", F.col("target") - full_copies * source_size
    )

    running_totals_df = with_running_total(
        rank_totals_df.filter(words > 0),
        [F.col("source"), F.col("rank")],
        "words",
        "through",
    )
    source_offsets_df = running_totals_df.groupBy("source").agg(
        F.min(F.col("through") - words).alias("start")
    )
    quotas_df = equi_join(
        source_offsets_df,
        targets_df.select("source", "quota"),
        ["source"],
        "inner",
        nulls_match=True,
    )
    remaining_quota = F.col("quota") - (F.col("through") - words - F.col("start"))
    cutoffs_df = (
        lookup_join(running_totals_df, quotas_df, ["source"], "inner", nulls_match=True)
        .filter((remaining_quota >= 0) & (remaining_quota < words))
        .select(
            "source",
            F.col("rank").alias("cut"),
            "tied",
            F.round(remaining_quota / words * F.col("tied")).alias("let_in"),
        )
    )
    return equi_join(
        targets_df.drop("weight", "quota"),
        cutoffs_df,
        ["source"],
        "left",
        nulls_match=True,
    )


def _with_sampled(docs_with_cutoffs_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Add the `sampled` flag. Duplicate rows share a rank, so ties at the cutoff are broken by row number."""
    rank = F.col("rank")
    cutoff = F.col("cut")
    num_tied = F.col("tied")
    num_to_sample = F.col("let_in")
    flagged_df = docs_with_cutoffs_df.withColumn(
        "sampled", (rank < cutoff) | ((rank == cutoff) & (num_to_sample == num_tied))
    )
    cutoff_splits_tie = (num_to_sample > 0) & (num_to_sample < num_tied)
    if cutoffs_df.filter(cutoff_splits_tie).isEmpty():
        return flagged_df
    needs_tiebreak = F.coalesce((rank == cutoff) & cutoff_splits_tie, F.lit(False))
    numbered_df = with_row_numbers(
        docs_with_cutoffs_df.filter(needs_tiebreak),
        [F.col("source"), F.col("row").cast("string")],
        "number",
    )
    resolved_ties_df = numbered_df.withColumn(
        "sampled", F.col("number") % num_tied < num_to_sample
    ).drop("number")
    return flagged_df.filter(~needs_tiebreak).unionByName(resolved_ties_df)
