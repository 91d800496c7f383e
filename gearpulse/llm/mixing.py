"""Mix sources to target weights by upsampling and downsampling with DataFrame operations.

Sizes are summed per source and the budget is allocated by weight, giving each source a sampling
rate. A document is included ``floor(rate)`` times, plus once more if a hash of its id falls below
the fractional part of the rate. No text is shuffled, and results are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearpulse.functions.randomness import DEFAULT_SEED, random_uniform
from gearpulse.functions.readings import finite_or_null
from gearpulse.llm.columns import pack, unpack, word_count
from gearpulse.operators.joins import lookup_join
from gearpulse.operators.ordering import running_sum, with_running_aggregates
from gearpulse.workspace import materialize

MAX_BROADCAST_BYTES = 32 * 2**20


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weight`` is evaluated on one row per ``source`` and can reference ``source_size`` and
    ``place``, the source's one-based rank in code point order, nulls last. Sources without a
    positive, finite weight are excluded. The total target size is ``budget`` times the corpus size,
    with each source capped at ``max_epochs`` times its own size.
    """

    weight: Column
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not (0 <= self.budget < math.inf and 0 <= self.max_epochs < math.inf):
            raise ValueError("budget and max_epochs must be finite and not negative.")


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up weights by source, falling back to ``default``. ``None`` matches the null source."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    index = ((F.col("place") - 1) % len(weights)).cast("int")
    return F.lit([float(weight) for weight in weights])[index]


def plan_mix(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Annotate each row with the number of times it appears in the mix.

    Adds ``size`` (the word count of ``text`` by default; null becomes 0), ``copies``, and the
    ``source_size``, ``target`` and ``rate`` of its ``source``. Null is treated as its own source.
    A source of size 0 has rate 0. Duplicate rows are all counted; rows with the same source and
    ``doc_id``, including null, share a random draw. Empty input returns an empty result.
    """
    size = word_count() if size is None else F.zeroifnull(size).cast("long")
    packed = pack(
        docs,
        F.struct("source").alias("origin"),
        size.alias("size"),
        random_uniform(["doc_id", "source"], "mix", config.seed).alias("draw"),
    )
    joined = lookup_join(
        packed,
        _compute_sampling_rates(packed, config),
        ["origin"],
        "left",
        MAX_BROADCAST_BYTES,
    )
    full_epochs = F.floor("rate")
    copies = full_epochs + (F.col("draw") < F.col("rate") - full_epochs).cast("long")
    output_columns = {
        name: F.col(name) for name in ("size", "source_size", "target", "rate")
    }
    return unpack(joined, **output_columns, copies=copies)


def mix_sources(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return each row unchanged, repeated the number of times computed by :func:`plan_mix`."""
    size = word_count() if size is None else size
    packed = pack(docs, F.col("doc_id"), F.col("source"), size.alias("size"))
    planned = plan_mix(packed, config, F.col("size"))
    repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return unpack(planned.select("row", repeats))


def _compute_sampling_rates(rows: DataFrame, config: MixConfig) -> DataFrame:
    """Compute one sampling rate per source. The ``origin`` struct is a null-safe join key."""
    sizes = rows.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.withColumn("unnamed", F.isnull("source"))
    sources = materialize(
        with_running_aggregates(
            sizes, [], ["unnamed", "source"], {"place": running_sum(F.lit(1))}
        )
        .withColumn("weight", config.weight.cast("double"))
        .withColumn("weight", F.greatest(finite_or_null("weight"), F.lit(0.0)))
        .withColumn("limit", F.col("source_size") * float(config.max_epochs))
    )
    target = F.least(
        "limit", F.col("weight") * _size_per_weight(sources, config.budget)
    )
    return sources.select(
        F.struct("source").alias("origin"),
        "source_size",
        target.alias("target"),
        F.zeroifnull(F.try_divide(target, "source_size")).alias("rate"),
    )


def _size_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the size per unit weight by iteratively redistributing capped sources' excess budget."""
    scale = 0.0
    while True:
        is_capped = F.col("limit") <= F.col("weight") * scale
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(is_capped, F.col("limit")))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        new_scale = (
            (budget * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if new_scale <= scale:
            return scale
        scale = new_scale
