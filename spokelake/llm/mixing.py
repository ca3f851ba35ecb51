"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents in a seeded random order, repeated `max_epochs` times.
A document's virtual finish time is the cumulative word count of its queue, including the document
itself, divided by the source's weight. Sorting by finish time interleaves the queues so that every
contiguous range of the mix has the target proportions, and the mix is truncated at the budget.
When a queue is exhausted, its share is redistributed to the others. Only sizes and keys are
sorted, never texts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spokelake.llm.frames import join_on_key, row_key, store
from spokelake.llm.running_totals import (
    sort_index_block,
    with_sort_index,
    with_preceding_sum,
)
from spokelake.llm.words import word_count
from spokelake.scratch import drop_materialized

# Maps the source name column to a weight column. Evaluated on a DataFrame with one row per source.
Weighting = Callable[[Column], Column]

# Each queue's running total is computed in 2^12 blocks.
_QUEUE_BLOCK_BITS = 12


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Return a weighting that looks up sources in `weights`, falling back to `default_weight`."""

    def get_weight(source: Column) -> Column:
        cases = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*cases, lit(default_weight))

    return get_weight


def repeating_weights(pattern: Sequence[float]) -> Weighting:
    """Return a weighting that cycles `pattern` over the sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit([float(weight) for weight in pattern])[source_index % len(pattern)]

    return get_weight


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan with materialized document sizes, per-source targets and sampled draws."""

    _documents: DataFrame
    _key: Column
    _sizes: DataFrame
    _sources: DataFrame
    _draws: DataFrame

    def documents(self) -> DataFrame:
        """Return the sampled documents, once per draw, with a zero-based `epoch` and `mix_offset`.

        `mix_offset` is the number of words before the draw, so it defines the training order.
        """
        return join_on_key(self._documents, self._key, self._draws, "inner")

    def report(self) -> DataFrame:
        """Return `id`, `source`, `size`, `source_size`, `target` and words `taken` per input row."""
        draw_counts = self._draws.groupBy("key").agg(count("*").alias("draws"))
        return (
            self._sizes.join(self._sources, "queue")
            .join(draw_counts, "key", "left")
            .select(
                col("key.id").alias("id"),
                col("queue.source").alias("source"),
                "size",
                "source_size",
                "target",
                (col("size") * coalesce("draws", lit(0))).alias("taken"),
            )
        )


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    identifier: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> MixPlan:
    """Plan a mix with a budget of `budget_share` times the total word count.

    A source's target is its weighted share of the budget, capped at `max_epochs` times its size;
    the excess is redistributed by weight. Documents are never split, so a source can miss its
    target by about one document. The plan depends on the rows and the seed, not on partitioning.

    Null is treated as a regular source. Documents without words, and sources with a null or
    non-positive weight, are never sampled. Rows with the same id, source and text are queued as
    one entry with their combined size, so they are sampled together.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    key = row_key(identifier, text, source, isnull(source))
    sizes = store(
        documents.select(
            key.alias("key"),
            struct(col(source).alias("source")).alias("queue"),
            word_count(text).alias("size"),
        )
    )
    sources = store(_compute_source_targets(sizes, weighting, budget_share, max_epochs))
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    finish_times = _compute_finish_times(sizes, sources, max_epochs, seed)
    ordered = with_sort_index(finish_times, "place", ["finish", "luck", "key", "epoch"])
    schedule = store(ordered.select("key", "epoch", "size", "place"))
    draws = store(
        with_preceding_sum(
            schedule,
            "mix_offset",
            col("size"),
            [],
            ["place"],
            sort_index_block("place"),
        )
        .filter(col("mix_offset") + col("size") / 2 <= budget)
        .select("key", "epoch", "mix_offset")
    )
    drop_materialized(schedule)
    return MixPlan(documents, key, sizes, sources, draws)


def _compute_source_targets(
    sizes: DataFrame, weighting: Weighting, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, weight and target. The windows only see one row per source."""
    sources = sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "weight", greatest(weighting(col("queue.source")), lit(0.0))
    )
    weight = col("weight")
    capacity = when(weight > 0, col("source_size") * max_epochs).otherwise(0)

    # Water-filling: for each source, assume only the preceding sources are exhausted, and compute
    # the virtual time at which the rest use up the remaining budget. The maximum of these times
    # is the actual end of the mix.
    global_window = Window.partitionBy()
    exhaustion_window = Window.orderBy(try_divide(capacity, weight), "queue")
    preceding_capacity = (
        F.sum(capacity).over(
            exhaustion_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - capacity
    )
    reverse_window = Window.orderBy(try_divide(capacity, weight).desc(), desc("queue"))
    remaining_weight = F.sum(weight).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    budget = F.sum("source_size").over(global_window) * budget_share
    with_end_times = sources.withColumn(
        "lasts_until", try_divide(budget - preceding_capacity, remaining_weight)
    )
    end_time = coalesce(F.max("lasts_until").over(global_window), lit(0.0))
    target = least(capacity, end_time * weight)
    return with_end_times.select(
        "queue", "source_size", "weight", target.alias("target")
    )


def _compute_finish_times(
    sizes: DataFrame, sources: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    randomized = (
        sizes.filter(col("size") > 0)
        .groupBy("key", "queue")
        .agg(F.sum("size").alias("size"))
        .withColumn("luck", xxhash64(lit(seed), "key"))
    )
    block_id = shiftright("luck", 64 - _QUEUE_BLOCK_BITS)
    order_cols = ["luck", "key"]
    queued = with_preceding_sum(
        randomized, "ahead", col("size"), ["queue"], order_cols, block_id
    )
    cumulative_words = col("epoch") * col("source_size") + col("ahead") + col("size")
    return (
        queued.join(sources.filter(col("weight") > 0), "queue")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .select(
            "key",
            "epoch",
            "size",
            "luck",
            (cumulative_words / col("weight")).alias("finish"),
        )
    )
