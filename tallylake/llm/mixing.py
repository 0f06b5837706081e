"""Mixing sources to target weights: full epochs first, then a weighted sample for the remainder of each budget.

Sampling follows Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006): each document gets an
exponentially distributed key divided by its quality, and documents are selected from each source in key order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.prefix_sums import with_exclusive_prefix_sum
from tallylake.llm.tables import read_corpus
from tallylake.llm.texts import text_or_empty, uniform_hash, word_count
from tallylake.operators.ranking import with_row_number
from tallylake.operators.skew import salted_join
from tallylake.storage import materialize, unique_name

MIN_QUALITY = 0.001


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence of weights assigned
    round-robin to sources sorted by name, nulls last. The total budget is ``volume`` times the corpus word count.
    Each source is capped at ``max_epochs`` times its own word count; any excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    volume: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def prose_quality(text: Column) -> Column:
    """Return a quality score that is near 1 for plain prose and falls quickly as the punctuation ratio grows."""
    return F.pow(
        F.try_divide(
            F.length(F.regexp_replace(text, r"\p{Punct}+", "")), F.length(text)
        ),
        8,
    )


def plan_mix(
    docs: DataFrame, config: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns ``doc_id``, ``size`` (in words), ``source_size``, the source's ``target``, ``taken`` (words sampled),
    ``source`` and ``copies``. Documents are never split, so a source misses its target by at most half a document.
    ``quality`` is the sampling weight for the final partial epoch; it defaults to ``prose_quality``, and null or tiny
    values are clamped to ``MIN_QUALITY``. The sample depends on the seed but not on the partitioning.

    A null source is treated as its own source, and null text has zero words. Duplicate rows all count and are included
    or excluded together. Rows with a null id derive their sampling key from their text.
    """
    keyed_docs = _assign_sampling_keys(docs, config, quality)
    with_quotas = salted_join(
        keyed_docs, _compute_quotas(keyed_docs, config), ["origin"]
    )
    copies = _copy_count(F.col("key"), F.col("quota"))
    return with_quotas.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "origin.source",
        copies.alias("copies"),
    )


def mix_documents(
    docs: DataFrame, config: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Repeat each row of ``docs`` as often as ``plan_mix`` specifies. Only the per-source quotas need to be joined."""
    source_col, quota_col, copy_col = (
        unique_name(label) for label in ("origin", "quota", "copy")
    )
    quotas = (
        _compute_quotas(_assign_sampling_keys(docs, config, quality), config)
        .select("origin", "quota")
        .toDF(source_col, quota_col)
    )
    with_quotas = salted_join(
        docs.withColumn(source_col, _source_join_key()), quotas, [source_col]
    )
    copies = _copy_count(_sampling_key(config, quality), F.col(quota_col))
    return with_quotas.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), copies))
    ).drop(source_col, quota_col, copy_col)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 150% of the corpus, with round-robin weights of 5, 2 and 1 and at most two epochs per source."""
    return plan_mix(read_corpus(spark, data_dir))


def _source_join_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct("source")


def _quality_weight(quality: Column | None) -> Column:
    return F.greatest(
        prose_quality(F.col("text")) if quality is None else quality, F.lit(MIN_QUALITY)
    )


def _sampling_key(config: MixConfig, quality: Column | None) -> Column:
    return -F.log(
        uniform_hash(F.coalesce("doc_id", F.xxhash64("text")), seed=config.seed)
    ) / _quality_weight(quality)


def _copy_count(key: Column, quota: Column) -> Column:
    return quota["epochs"] + F.when(key <= quota["last_key"], 1).otherwise(0)


def _assign_sampling_keys(
    docs: DataFrame, config: MixConfig, quality: Column | None
) -> DataFrame:
    size = word_count(text_or_empty())
    key = _sampling_key(config, quality)
    return materialize(
        docs.select(
            "doc_id",
            _source_join_key().alias("origin"),
            size.alias("size"),
            key.alias("key"),
        ),
        "draws",
    )


def _compute_quotas(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target and ``quota``: full ``epochs`` and the partial epoch's cutoff ``last_key``."""
    sources = _with_targets(keyed_docs, config)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    sources = sources.withColumns(
        {"epochs": epochs, "rest": F.col("target") - epochs * F.col("source_size")}
    )
    # The log scale limits skew: regardless of quality, at most 1 / e of exponential keys fall in any unit interval.
    cumulative = with_exclusive_prefix_sum(
        salted_join(keyed_docs, sources, ["origin"]),
        "origin",
        F.log("key"),
        ["key"],
        F.col("size"),
    )
    last_key = F.max(
        F.when(F.col("before") + F.col("size") / 2 < F.col("rest"), F.col("key"))
    )
    cutoffs = cumulative.groupBy("origin", "source_size", "target", "epochs").agg(
        last_key.alias("last_key")
    )
    quota = F.struct("epochs", "last_key").alias("quota")
    return materialize(
        cutoffs.select("origin", "source_size", "target", quota), "quotas"
    )


def _with_targets(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute per-source word targets by water-filling, redistributing the excess of capped sources by weight."""
    sources = keyed_docs.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(_with_weights(sources, config.weights), "sources")
    size = F.col("source_size")
    weight = F.col("weight")
    limit = size * config.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= limit
        remaining_budget = F.sum(size) * config.volume - F.sum(
            F.when(is_capped, limit).otherwise(0)
        )
        next_estimate = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, limit.cast("double"))
            )
        words_per_weight = next_estimate


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        weight_expr = F.when(F.lit(False), 0.0)
        for name, weight in weights.items():
            weight_expr = weight_expr.when(source.eqNullSafe(name), float(weight))
        return sources.withColumn("weight", weight_expr.otherwise(0.0))
    numbered = with_row_number(sources, [], [source.asc_nulls_last()], "turn")
    cycle = F.lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", F.get(cycle, ((F.col("turn") - 1) % len(weights)).cast("int"))
    ).drop("turn")
