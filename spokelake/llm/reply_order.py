"""Depth-first ordering of reply trees of any depth or width.

An Euler tour enters and exits each message once, and each step points to its predecessor.
Pointer jumping then reaches each tree's root in a logarithmic number of joins. Every step has at
most one successor, so no join has a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, shiftright, struct

from spokelake.llm.frames import store
from spokelake.llm.running_totals import sort_index_block, with_preceding_max
from spokelake.scratch import drop_materialized


def compute_reply_order(messages: DataFrame) -> DataFrame:
    """Return the `root` id and the zero-based `depth` and `position` for each message `number`.

    `messages` must be materialized and have `id`, `number` (from `with_sort_index`) and `parent`
    (the parent's number, or null) columns. Positions are in preorder, with siblings sorted by
    number.
    """
    tour = store(_jump_pointers(_build_euler_tour(messages)))
    while not tour.filter(col("before").isNotNull()).isEmpty():
        previous_tour = tour
        tour = store(_jump_pointers(_jump_pointers(tour)))
        drop_materialized(previous_tour)
    return tour.filter(col("step") % 2 == 0).select(
        shiftright("step", 1).alias("number"),
        "root",
        (col("entered") - col("left") - 1).alias("depth"),
        (col("entered") - 1).alias("position"),
    )


def _build_euler_tour(messages: DataFrame) -> DataFrame:
    def entry_step_id(number_col: str) -> Column:
        return 2 * col(number_col)

    def exit_step_id(number_col: str) -> Column:
        return entry_step_id(number_col) + 1

    def make_step(step_id: Column, predecessor_id: Column, is_entry: int) -> Column:
        counts = {"entered": is_entry, "left": 1 - is_entry}
        count_cols = (
            lit(count).cast("long").alias(name) for name, count in counts.items()
        )
        return struct(
            step_id.alias("step"), predecessor_id.alias("before"), *count_cols
        )

    replies = messages.select("number", "parent").dropna()
    siblings = with_preceding_max(
        replies,
        "sibling",
        col("number"),
        ["parent"],
        ["number"],
        sort_index_block("number"),
    )
    last_replies = (
        replies.groupBy("parent").agg(F.max("number")).toDF("number", "last_reply")
    )
    steps = array(
        make_step(
            entry_step_id("number"),
            coalesce(exit_step_id("sibling"), entry_step_id("parent")),
            is_entry=1,
        ),
        make_step(
            exit_step_id("number"),
            coalesce(exit_step_id("last_reply"), entry_step_id("number")),
            is_entry=0,
        ),
    )
    return (
        messages.join(siblings.drop("parent"), "number", "left")
        .join(last_replies, "number", "left")
        .select(inline(steps), col("id").alias("root"))
    )


def _jump_pointers(tour: DataFrame) -> DataFrame:
    """Double the span each step's counts cover, unless the step has already reached its root."""
    predecessors = tour.select(
        col("step").alias("before"), struct(*tour.columns).alias("earlier")
    )
    advanced = tour.join(predecessors, "before").select(
        "step",
        "earlier.before",
        *(
            (col(name) + col("earlier")[name]).alias(name)
            for name in ("entered", "left")
        ),
        "earlier.root",
    )
    return tour.filter(col("before").isNull()).unionByName(advanced)
