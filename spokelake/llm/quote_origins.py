"""Exact search for the earlier message whose body covers the most of each quote.

An initial candidate is scored against all the quoted sentences. Competing candidates are the
messages that contain the quote's rarest sentences, stopping once the remaining sentences are too
short in total to beat the initial score. Messages that share a common footer are therefore searched
only when one of them could win, and duplicate bodies are searched once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    first,
    flatten,
    get,
    inline,
    lit,
    named_struct,
    sort_array,
    struct,
    transform,
    when,
)

from spokelake.llm.frames import store
from spokelake.llm.running_totals import sort_index_block, with_preceding_max
from spokelake.scratch import drop_materialized

_QUOTATION_KEY = ["number", "level"]
_PASSAGE_KEY = ["board", "passage"]


def find_originals(messages: DataFrame, min_share: float) -> DataFrame:
    """Return the `original` message number for each message's quote `level` that has a match.

    `messages` must be materialized and have `board`, `number` (from `with_sort_index`) and
    `passages` (from `with_level_hashes`) columns. The result is also materialized.
    """
    body_passages = F.filter("passages", lambda passage: passage["level"] == 0)
    bodies = messages.select(
        "board",
        col("number").alias("original"),
        get(F.filter(body_passages, lambda passage: passage["length"] == 0), 0)[
            "passage"
        ].alias("whole"),
        F.filter(body_passages, lambda passage: passage["length"] > 0).alias("written"),
    ).filter(col("whole").isNotNull())

    initial_candidates = store(
        _score_candidates(_find_initial_candidates(messages, min_share), bodies)
    )
    # A message containing every sentence cannot be later than the latest writer of any one of them.
    upper_bound = _candidate_score("findable", array_min("quoted.latest"))
    unresolved = initial_candidates.filter(upper_bound > col("score"))
    competing_texts = store(_find_competing_texts(unresolved, bodies))
    competing_candidates = _find_latest_copies(competing_texts, bodies).join(
        unresolved.drop("original", "score"), _QUOTATION_KEY
    )
    originals = store(
        initial_candidates.unionByName(_score_candidates(competing_candidates, bodies))
        .filter(col("score.length") >= col("needed"))
        .groupBy(*_QUOTATION_KEY)
        .agg(F.max("score")["original"].alias("original"))
    )
    drop_materialized(initial_candidates, competing_texts)
    return originals


def _find_initial_candidates(messages: DataFrame, min_share: float) -> DataFrame:
    """Pick a likely `original` for each quote.

    Prefers the latest exact match, and falls back to the message that is the latest writer of the
    largest share of the quote. `quoted` holds the sentences that have an earlier writer, and
    `findable` is their total length.
    """
    quoted_passages = _with_latest_writer(
        messages.select("board", "number", inline("passages"))
    )
    length, latest = col("length"), col("latest")
    is_matched = latest.isNotNull() & (length > 0)
    writer_totals = quoted_passages.groupBy("board", *_QUOTATION_KEY, "latest").agg(
        collect_list(when(is_matched, struct("passage", "length", "latest"))).alias(
            "quoted"
        ),
        F.max(when(length == 0, latest)).alias("verbatim"),
        F.sum(length).alias("length"),
    )
    top_writer = F.max(when(is_matched, struct("length", "latest")))["latest"]
    candidates = writer_totals.groupBy("board", *_QUOTATION_KEY).agg(
        flatten(collect_list("quoted")).alias("quoted"),
        F.sum(when(is_matched, length)).alias("findable"),
        (min_share * F.sum(length)).alias("needed"),
        coalesce(F.max("verbatim"), top_writer).alias("original"),
    )
    return candidates.filter(col("original").isNotNull())


def _find_competing_texts(candidates: DataFrame, bodies: DataFrame) -> DataFrame:
    """Return the `whole` hash of every body that could outscore each quote's initial candidate."""
    distinct_bodies = bodies.groupBy("board", "whole").agg(
        F.min("original").alias("first"),
        F.max("original").alias("last"),
        first("written.passage").alias("passage"),
    )
    inverted_index = distinct_bodies.withColumn("passage", explode("passage"))
    frequencies = inverted_index.groupBy(*_PASSAGE_KEY).count()

    # A sentence's `reach` is an upper bound on the score of a body that contains no rarer sentence.
    frequency_window = Window.partitionBy(*_QUOTATION_KEY).orderBy(
        desc("count"), "passage"
    )
    probe_passages = (
        candidates.select("board", *_QUOTATION_KEY, "needed", "score", inline("quoted"))
        .join(frequencies, _PASSAGE_KEY)
        .withColumn("reach", F.sum("length").over(frequency_window))
        .filter(
            (col("reach") >= col("needed"))
            & (_candidate_score("reach", "latest") > col("score"))
        )
    )
    return (
        probe_passages.join(inverted_index, _PASSAGE_KEY)
        .filter(
            (col("first") < col("number"))
            & (_candidate_score("reach", "last") > col("score"))
        )
        .select("board", *_QUOTATION_KEY, "whole")
        .distinct()
    )


def _find_latest_copies(texts: DataFrame, bodies: DataFrame) -> DataFrame:
    """Return as `original` the latest message before each quote with the given `whole` hash."""
    body_hashes = bodies.select(
        "board", col("original").alias("number"), lit(0).alias("level"), "whole"
    )
    matches = _with_latest_writer(
        texts.unionByName(body_hashes).withColumnRenamed("whole", "passage")
    )
    return matches.select(*_QUOTATION_KEY, col("latest").alias("original"))


def _with_latest_writer(passages: DataFrame) -> DataFrame:
    """Return the quoted passages with their `latest` earlier writer's message number, or null."""
    level = col("level")
    writer = when(level == 0, col("number"))
    with_latest = with_preceding_max(
        passages,
        "latest",
        writer,
        _PASSAGE_KEY,
        ["number", level.desc()],
        sort_index_block("number"),
    )
    return with_latest.filter(level > 0)


def _score_candidates(candidates: DataFrame, bodies: DataFrame) -> DataFrame:
    """Add a `score` for each `original`, based on all the `quoted` sentences in its body."""

    def to_sentence_struct(passage: Column, length: Column) -> Column:
        return struct(
            passage.cast("long").alias("passage"), length.cast("long").alias("length")
        )

    def accumulate_overlap(acc: Column, current: Column) -> Column:
        matched_length = when(
            current["passage"] == acc["passage"], current["length"]
        ).otherwise(0)
        return to_sentence_struct(current["passage"], acc["length"] + matched_length)

    # Sort both arrays together so shared sentences are adjacent. Intersecting structs is quadratic.
    sentence_arrays = (
        transform(col_name, lambda x: to_sentence_struct(x["passage"], x["length"]))
        for col_name in ("quoted", "written")
    )
    overlap = aggregate(
        sort_array(concat(*sentence_arrays)),
        to_sentence_struct(lit(-1), lit(0)),
        accumulate_overlap,
    )
    joined = candidates.join(bodies.select("original", "written"), "original")
    return joined.withColumn(
        "score", _candidate_score(overlap["length"], "original")
    ).drop("written")


def _candidate_score(length: Column | str, original: Column | str) -> Column:
    """Build a struct that ranks candidates by matched length, with ties going to the later one."""
    return named_struct(lit("length"), length, lit("original"), original)
