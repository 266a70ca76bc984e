"""Temperature sampling: rebalance corpus sources and sample each one's share of a token budget.

A source's weight is its share of the tokens raised to an exponent. An exponent of 1 keeps the
natural distribution and 0 weights all sources equally. This module uses only the DataFrame API.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from emberline.llm.steps import materialise
from emberline.operators.joins import lookup_join
from emberline.operators.ranking import with_running_totals

_WORD = r"[^\x20\x09-\x0D]+"

# Each pass over the sources evaluates every midpoint the next six bisection steps could need.
_HALVINGS_PER_PASS, _PASSES = 6, 4


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mix. Tokens are words delimited by ASCII whitespace.

    Sources are rebalanced until the entropy of their weights is `target_entropy` times that of
    uniform weights, or until the smallest source would exceed `max_epochs`. A mix that is already
    balanced enough is unchanged. `budget` is the number of tokens to sample, as a multiple of the
    corpus size.
    """

    target_entropy: float = 0.999
    max_epochs: float = 4.0
    budget: float = 1.0
    block_tokens: int = 100_000
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1 or self.block_tokens < 1:
            raise ValueError(
                "The target entropy must lie in [0, 1], and a block must hold tokens."
            )
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "The budget must be positive and within reach of `max_epochs`."
            )


def plan_mix(documents: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Materialise one row per source with its `tokens`, `weight`, `quota` and sampling cutoff.

    A source's documents are hashed into blocks, which are read in a different order each epoch. The
    quota covers `full_epochs`, plus a partial epoch up to block key `last_turn` and document hash
    `last_draw`. The sample never exceeds the quota and falls short by less than one document.
    """
    token_count = F.regexp_count("text", F.lit(_WORD)).cast("long")
    doc_sizes = materialise(
        _drop_blank_documents(documents).select(
            _source_key(), "doc_id", token_count.alias("n_tokens")
        )
    )
    sources = materialise(
        doc_sizes.groupBy("key").agg(F.sum("n_tokens").alias("tokens"))
    )
    quotas = _with_quotas(sources, mixture)

    block_assignments = lookup_join(doc_sizes, quotas, ["key"]).select(
        "key",
        _block_sort_key(F.col("full_epochs"), mixture).alias("turn"),
        _document_hash(mixture).alias("draw"),
        "n_tokens",
        (F.col("quota") % F.col("tokens")).alias("remainder"),
    )
    blocks = block_assignments.groupBy("key", "turn", "remainder").agg(
        F.sum("n_tokens").alias("held")
    )
    cutoff_blocks = (
        with_running_totals(blocks, ["key"], ["turn"], ["held"])
        .selectExpr("key", "turn", "remainder - (held_so_far - held) AS room", "held")
        .where("0 <= room AND room < held")
    )
    cumulative_tokens = F.sum("n_tokens").over(
        Window.partitionBy("key", "turn").orderBy("draw")
    )
    cutoffs = (
        block_assignments.join(cutoff_blocks, ["key", "turn"])
        .groupBy("key", "turn", "room", "draw")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("fits", cumulative_tokens <= F.col("room"))
        .groupBy("key", F.col("turn").alias("last_turn"))
        .agg(F.max(F.when(F.col("fits"), F.col("draw"))).alias("last_draw"))
    )
    return materialise(
        quotas.join(cutoffs, "key").select("key.source", "*").drop("key")
    )


def sample_mix(documents: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return each document once per `epoch` in which `plan_mix` samples it, without shuffling text.

    Adds the source's `weight`, the `exponent`, and `position`. Sorting by position keeps blocks
    contiguous and interleaves the sources evenly.

    A null source is treated as a separate source. Null and blank texts have no tokens and are never
    sampled, and texts are never truncated. Within a source, rows with the same id (including null)
    are all counted and sampled together. Existing columns with the four added names are overwritten
    and all others are preserved. Empty input produces an empty result.
    """
    added_columns = ("weight", "exponent", "epoch", "position")
    row = F.col("row")
    for name in added_columns:
        row = row.withField(name, F.col(name))
    return _sample_epochs(documents, mixture).select(row.alias("row")).select("row.*")


def resample(documents: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return the same rows as `sample_mix`, with only the input columns."""
    return _sample_epochs(documents, mixture).select("row.*")


def _sample_epochs(documents: DataFrame, mixture: Mixture) -> DataFrame:
    plan = plan_mix(documents, mixture).select(_source_key(), "*")
    rows = _drop_blank_documents(documents).select(
        _source_key(), "doc_id", F.struct("*").alias("row")
    )
    block_key = _block_sort_key(F.col("epoch"), mixture)
    is_within_quota = (
        (F.col("epoch") < F.col("full_epochs"))
        | (block_key < F.col("last_turn"))
        | (
            (block_key == F.col("last_turn"))
            & (_document_hash(mixture) <= F.col("last_draw"))
        )
    )
    token_offset = (F.col("epoch") + block_key / 2.0**64 + 0.5) * F.col("tokens")
    return (
        lookup_join(rows, plan, ["key"])
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0).cast("long"), "full_epochs"))
        )
        .where(is_within_quota)
        .withColumn("position", F.try_divide(token_offset, "quota"))
    )


def _drop_blank_documents(documents: DataFrame) -> DataFrame:
    return documents.where(F.col("text").rlike(_WORD))


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct("source").alias("key")


def _document_hash(mixture: Mixture) -> Column:
    return F.xxhash64(F.lit(mixture.seed), "doc_id")


def _block_sort_key(epoch: Column, mixture: Mixture) -> Column:
    """Return the hash that orders a source's blocks within an epoch."""
    return F.xxhash64(
        F.lit(mixture.seed),
        "key",
        epoch,
        F.pmod(_document_hash(mixture), F.col("n_blocks")),
    )


def _with_quotas(sources: DataFrame, mixture: Mixture) -> DataFrame:
    corpus_stats = sources.selectExpr(
        "count(*) AS n_sources",
        "coalesce(sum(tokens), 1) AS tokens",
        "min(tokens) AS least",
    ).first()
    exponent, weight_sum = (
        _bisect_exponent(sources, corpus_stats, mixture)
        if corpus_stats.n_sources > 1
        else (1.0, 1.0)
    )
    weight = F.pow(F.col("tokens") / corpus_stats.tokens, exponent) / weight_sum
    target_tokens = F.round(weight * (mixture.budget * corpus_stats.tokens))
    quota = F.floor(F.least(target_tokens, F.col("tokens") * mixture.max_epochs))
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    ).withColumns(
        {
            "full_epochs": F.expr("quota div tokens"),
            "n_blocks": F.ceil(F.col("tokens") / mixture.block_tokens),
        }
    )


def _bisect_exponent(
    sources: DataFrame, corpus_stats: Row, mixture: Mixture
) -> tuple[float, float]:
    """Return the smallest exponent within the entropy and epoch limits, and its weight sum.

    Both the entropy and the smallest source's epoch count decrease as the exponent increases.
    """

    def exceeds_limits(candidate: Row) -> bool:
        entropy = (
            math.log(candidate.weight_sum)
            - candidate.weighted_logs / candidate.weight_sum
        )
        unnormalised_epochs = mixture.budget * (
            corpus_stats.least / corpus_stats.tokens
        ) ** (candidate.exponent - 1)
        return (
            entropy > mixture.target_entropy * math.log(corpus_stats.n_sources) + 1e-12
            or unnormalised_epochs / candidate.weight_sum > mixture.max_epochs
        )

    log_weight = F.col("exponent") * F.log(F.col("tokens") / corpus_stats.tokens)
    n_steps = 2**_HALVINGS_PER_PASS
    low = 0.0
    high = 1.0
    weight_sum = 1.0
    for _ in range(_PASSES):
        candidates = sorted(
            sources.withColumn(
                "step", F.explode(F.sequence(F.lit(1), F.lit(n_steps - 1)))
            )
            .withColumn("exponent", low + F.col("step") * ((high - low) / n_steps))
            .groupBy("exponent")
            .agg(
                F.sum(F.exp(log_weight)).alias("weight_sum"),
                F.sum(F.exp(log_weight) * log_weight).alias("weighted_logs"),
            )
            .collect()
        )
        while candidates:
            mid = len(candidates) // 2
            midpoint = candidates[mid]
            if exceeds_limits(midpoint):
                low = midpoint.exponent
                candidates = candidates[mid + 1 :]
            else:
                high = midpoint.exponent
                weight_sum = midpoint.weight_sum
                candidates = candidates[:mid]
    return high, weight_sum
