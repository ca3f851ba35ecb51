"""Thread messages that quote each other, such as mailing list posts, into chat transcripts.

Texts are compared as sets of sentence hashes. A message is scored on every quoted sentence that it
contains as original text, regardless of how many later messages repeat that sentence.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    get,
    isnull,
    lit,
    min_by,
    replace,
    size,
    sort_array,
    struct,
    xxhash64,
)

from spokelake.llm.arrays import to_list_array, lengths_to_offsets
from spokelake.llm.frames import (
    join_on_key,
    with_arrow_columns,
    row_key,
    store,
    to_valid_utf8,
)
from spokelake.llm.quote_origins import find_originals
from spokelake.llm.quotes import hash_passages, with_level_hashes, strip_quotes
from spokelake.llm.reply_order import compute_reply_order
from spokelake.llm.running_totals import with_sort_index
from spokelake.scratch import drop_materialized

UNKNOWN_ROLE = "unknown"

_PASSAGES_SCHEMA = "passages array<struct<level: long, passage: long, length: long>>"


def link_conversations(
    messages: DataFrame,
    id_col: str = "message_id",
    timestamp_col: str = "sent_at",
    text_col: str = "text",
    board: str | None = None,
    min_share: float = 0.3,
) -> DataFrame:
    """Link each message to its parent and compute its position in the conversation.

    Each quote level is matched to its original: the earlier message (on the same `board`, if
    given) whose body covers the largest share of the quote by length, and at least `min_share`.
    Ties go to the later message. Adds `quoted` (the `level` and `id` of each matched original),
    `parent_id` (the original at the lowest level), `conversation_id` (the root message's id),
    zero-based `depth` and `position` in reply order, and `body` (the text without quotes).

    Null text is treated as empty. A message with no matched quotes starts a new conversation.
    Messages are ordered by `timestamp_col` and then by id, nulls first. Null is treated as a
    separate board. Duplicate rows count as one message and all get the same result.
    """
    board_hash = xxhash64(board, isnull(board)) if board else lit(0)
    key = row_key(id_col, text_col, timestamp_col, board_hash)
    passthrough_cols = {"key": key, "sent": col(timestamp_col), "board": board_hash}
    parsed = with_arrow_columns(
        messages,
        [to_valid_utf8(text_col)],
        _parse_passages,
        _PASSAGES_SCHEMA,
        passthrough_cols,
    )
    parsed = store(parsed.dropDuplicates(["key"]))
    indexed = store(with_sort_index(parsed, "number", ["sent", "key"]))

    id_lookup = indexed.select("number", "key", "key.id")
    originals = find_originals(indexed, min_share)
    quote_links = (
        originals.join(
            id_lookup.select(col("number").alias("original"), "id"), "original"
        )
        .groupBy("number")
        .agg(
            min_by("original", "level").alias("parent"),
            sort_array(collect_list(struct("level", "id"))).alias("quoted"),
        )
    )
    linked = store(id_lookup.join(quote_links, "number", "left"))
    drop_materialized(parsed, indexed, originals)

    thread_info = linked.join(compute_reply_order(linked), "number").select(
        "key",
        coalesce("quoted", array()).alias("quoted"),
        get("quoted", 0)["id"].alias("parent_id"),
        col("root").alias("conversation_id"),
        "depth",
        "position",
    )
    return with_arrow_columns(
        join_on_key(messages, key, thread_info),
        [to_valid_utf8(text_col)],
        _extract_bodies,
        "body string",
    )


def format_chat_turn(role_col: str = "role", body_col: str = "body") -> Column:
    """Format a turn as training text, escaping special tokens to prevent role injection."""
    escaped_role, escaped_body = (
        replace(coalesce(col_name, lit(default)), lit("<|"), lit("< |"))
        for col_name, default in ((role_col, UNKNOWN_ROLE), (body_col, ""))
    )
    return concat(lit("<|"), escaped_role, lit("|>\n"), escaped_body, lit("<|end|>\n"))


def build_transcripts(
    linked: DataFrame, role_col: str = "role", turns_per_part: int = 256
) -> DataFrame:
    """Build each linked conversation's transcript `text`, split by a zero-based `part` if long."""
    turns = linked.select(
        "conversation_id",
        floor(col("position") / turns_per_part).alias("part"),
        struct("position", format_chat_turn(role_col).alias("text")).alias("turn"),
    )
    sorted_turns = sort_array(collect_set("turn"))
    return turns.groupBy("conversation_id", "part").agg(
        size(sorted_turns).alias("turns"),
        array_join(sorted_turns["text"], "").alias("text"),
    )


def _parse_passages(texts: pa.Array) -> list[pa.Array]:
    passages_per_text = [
        with_level_hashes(hash_passages(text.decode())) for text in texts.to_pylist()
    ]
    columns = (
        np.array(list(chain.from_iterable(passages_per_text)), np.int64)
        .reshape(-1, 3)
        .T
    )
    structs = pa.StructArray.from_arrays(list(columns), ["level", "passage", "length"])
    return [
        to_list_array(
            structs,
            lengths_to_offsets([len(passages) for passages in passages_per_text]),
        )
    ]


def _extract_bodies(texts: pa.Array) -> list[pa.Array]:
    return [
        pa.array(
            [strip_quotes(text.decode()) for text in texts.to_pylist()], pa.string()
        )
    ]
