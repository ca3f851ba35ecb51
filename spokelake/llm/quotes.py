"""Parse email- and forum-style quotes, which are prefixed with one `>` per nesting level."""

from __future__ import annotations

import re
import unicodedata
from itertools import groupby

from xxhash import xxh3_64_intdigest

_LINE_PATTERN = re.compile(r"^((?:[ \t]*>)*+)(.*)$", re.MULTILINE)
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(wrote|writes|said|schrieb|a écrit|escribió)\b[^.!?]{0,80}:\s*$"
)
_PASSAGE_END_PATTERN = re.compile(r"[.!?]\s+|\n\s*\n")


def split_quote_blocks(text: str) -> list[tuple[int, str]]:
    """Split text into (level, block) pairs of consecutive lines, with quote markers removed.

    Level 0 is the sender's own text. Attribution lines such as "Kim wrote:" are dropped.
    """
    lines = _LINE_PATTERN.findall(text)
    runs = [
        (level, [content for _, content in run])
        for level, run in groupby(lines, lambda line: line[0].count(">"))
    ]
    blocks = []
    for (level, run), (next_level, _) in zip(runs, [*runs[1:], (0, [])]):
        block = "\n".join(run).strip("\r\n")
        preceding_text, _, last_line = block.rstrip().rpartition("\n")
        if (
            next_level > level
            and last_line.endswith(":")
            and _ATTRIBUTION_PATTERN.search(last_line)
        ):
            block = preceding_text.strip("\r\n")
        if block.strip():
            blocks.append((level, block))
    return blocks


def strip_quotes(text: str) -> str:
    """Return the sender's own text, without quotes or attribution lines."""
    return "\n".join(block for level, block in split_quote_blocks(text) if level == 0)


def hash_passages(text: str) -> set[tuple[int, int, int]]:
    """Return (level, 63-bit hash, length) for each sentence, ignoring case and line wrapping."""
    passages = set()
    for level, block in split_quote_blocks(text):
        for sentence in _PASSAGE_END_PATTERN.split(
            unicodedata.normalize("NFKC", block).casefold() + " "
        ):
            if normalized := " ".join(sentence.split()):
                passages.add(
                    (
                        level,
                        xxh3_64_intdigest(normalized.encode()) >> 1,
                        len(normalized),
                    )
                )
    return passages


def with_level_hashes(
    passages: set[tuple[int, int, int]],
) -> list[tuple[int, int, int]]:
    """Extend `hash_passages` output with a zero-length entry per level, hashing all its sentences."""
    sorted_passages = sorted(passages)
    level_hashes = []
    for level, run in groupby(sorted_passages, lambda passage: passage[0]):
        hashes = b"".join(passage_hash.to_bytes(8) for _, passage_hash, _ in run)
        level_hashes.append((level, xxh3_64_intdigest(hashes) >> 1, 0))
    return sorted_passages + level_hashes
