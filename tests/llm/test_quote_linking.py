"""Test conversation reconstruction from quoted text. All messages are synthetic."""

from collections import defaultdict
from random import Random
from textwrap import fill, indent

from spokelake.llm.quote_linking import link_conversations, build_transcripts
from spokelake.llm.quotes import hash_passages, split_quote_blocks, strip_quotes
from tests.builders import collect_rows, table
from tests.llm.corpora import prose, collect_records, with_colliding_columns

MESSAGES_SCHEMA = (
    "message_id string, sent_at long, text string, role string, list string"
)


def make_messages(spark, *rows):
    return with_colliding_columns(
        table(spark, MESSAGES_SCHEMA, [(*row, None, None)[:5] for row in rows])
    )


def quote_text(text):
    return indent(text, "> ", lambda line: True)


def get_quoted_message_ids(linked_df):
    return {
        (row["message_id"], quote["level"]): quote["id"]
        for row in collect_records(linked_df)
        for quote in row["quoted"]
    }


def test_parses_quote_levels_and_drops_attribution_lines():
    text = "Hi,\r\nKim wrote:\r\n\r\n> Lee wrote:\n > > old\n>newer\nmine > yours\nI wrote:"
    trailing_text = "mine > yours\nI wrote:"
    assert split_quote_blocks(text) == [
        (0, "Hi,"),
        (2, " old"),
        (1, "newer"),
        (0, trailing_text),
    ]
    assert strip_quotes(text) == f"Hi,\n{trailing_text}"


def test_passage_hashes_ignore_case_whitespace_and_line_wrapping():
    wrapped_hashes = hash_passages("Is it ﬁne?  It is\nfine.")
    assert wrapped_hashes == hash_passages("IS IT\tFINE? it is fine.\n")
    assert hash_passages("It is fine.") != hash_passages("It is not fine.")


def test_reconstructs_random_reply_trees_in_depth_first_order(spark):
    rng = Random(9)
    bodies = []
    texts = []
    parents = []
    for i in range(400):
        # Generate several roots, one high-fan-out message, a long chain, and random branches.
        parent = None if i < 5 else 0 if i < 120 else i - 1
        parents.append(rng.randrange(i) if i >= 250 else parent)
        bodies.append(" ".join(prose(rng, 12).split()) + ". Thanks.")
        quoted = ""
        if (parent := parents[-1]) is not None:
            grandparent_quote = (
                ""
                if parents[parent] is None
                else quote_text(bodies[parents[parent]]) + "\n"
            )
            quoted = f"Someone wrote:\n{quote_text(grandparent_quote + fill(bodies[parent].upper(), 30))}\n"
        texts.append(quoted + bodies[-1])

    replies, expected = defaultdict(list), {}
    for i, parent in enumerate(parents):
        replies[parent].append(i)
    for root in replies[None]:
        stack, position = [(root, 0)], 0
        while stack:
            i, depth = stack.pop()
            parent = None if i == root else f"m{parents[i]}"
            expected[f"m{i}"] = (parent, f"m{root}", depth, position, bodies[i])
            stack += [(reply, depth + 1) for reply in reversed(replies[i])]
            position += 1

    rows = [(f"m{i}", i, text) for i, text in enumerate(texts)]
    results = collect_records(link_conversations(make_messages(spark, *rows)))
    columns = ("parent_id", "conversation_id", "depth", "position", "body")
    assert {
        row["message_id"]: tuple(row[name] for name in columns) for row in results
    } == expected
    assert all(len(row["quoted"]) == min(row["depth"], 2) for row in results)


def test_links_quotes_to_source_despite_shared_boilerplate(spark):
    footer = "You get this mail because you subscribed to the example list."
    boilerplate = ["Stock line a.", "Stock line b.", "Stock line c.", "Stock line d."]
    texts = {
        "advice": f"Restart it. {footer}",
        "lunch": f"Lunch? {footer}",
        "to advice": f"> Restart it. {footer}\nThat worked. {footer}",
        "to lunch": f"> Lunch? {footer}\nAt noon. {footer}",
        "all stock": " ".join([*boilerplate, "This is not quoted."]),
        **{line: line for line in boilerplate},
        "to all stock": quote_text(" ".join(boilerplate)),
    }
    rows = [
        (message_id, sent_at, text)
        for sent_at, (message_id, text) in enumerate(texts.items())
    ]
    assert get_quoted_message_ids(link_conversations(make_messages(spark, *rows))) == {
        ("to advice", 1): "advice",
        ("to lunch", 1): "lunch",
        ("to all stock", 1): "all stock",
    }


def test_quote_sources_match_brute_force_search(spark):
    rng = Random(11)
    rows = []
    prior_messages = defaultdict(list)
    expected = {}
    sentences = [f"Line {i:02}{' on' * (i % 4)}" for i in range(40)]

    def sample_sentences():
        weights = [1 / rank for rank in range(1, len(sentences) + 1)]
        return set(rng.choices(sentences, weights, k=rng.randint(1, 8)))

    for i in range(500):
        board, body = rng.choice([None, "other"]), sample_sentences()
        full_quote = (
            rng.choice(prior_messages[board])[1]
            if prior_messages[board]
            else sample_sentences()
        )
        blocks = [
            body,
            sample_sentences(),
            full_quote,
            sample_sentences() | {"Nobody ever wrote this rather long sentence"},
        ]
        lines = (
            ">" * level + ". ".join(sorted(block)) + "."
            for level, block in enumerate(blocks)
        )
        rows.append((f"m{i}", i, "\n".join(lines), None, board))
        for level, block in enumerate(blocks[1:], 1):
            scores = [
                (sum(map(len, block & prior_body)), source_id)
                for source_id, prior_body in prior_messages[board]
            ]
            overlap_length, source_id = max(scores, default=(0, None))
            if overlap_length >= 0.3 * sum(map(len, block)):
                expected[f"m{i}", level] = f"m{source_id}"
        prior_messages[board].append((i, body))

    assert (
        get_quoted_message_ids(
            link_conversations(make_messages(spark, *rows), board="list")
        )
        == expected
    )


def test_assigns_parent_and_depth_for_edge_case_messages(spark):
    long_text = prose(Random(10), 50_000)
    rows = [
        ("first", None, "Shall we meet at noon?"),
        ("copy", 1, "Shall we meet at noon?"),
        *[("to the latest copy", 2, "> Shall we meet at noon?\nYes.")] * 2,
        ("parent missing", 3, "> A message that was lost.\n> > Yes.\nGood."),
        ("too early", 4, "> Not written yet."),
        ("late", 5, "Not written yet.\n> Not written yet."),
        ("other list", 6, "> Not written yet.", None, "elsewhere"),
        ("one word in common", 7, "> Good. But most of this was never written."),
        ("no text", 7, None),
        (None, 8, long_text),
        ("long", 9, quote_text(long_text)),
    ]
    linked_df = link_conversations(make_messages(spark, *rows), board="list")
    results = collect_records(linked_df)
    assert len(results) == len(rows)
    replies = [row for row in results if row["depth"]]
    assert {row["message_id"]: (row["parent_id"], row["depth"]) for row in replies} == {
        "to the latest copy": ("copy", 1),
        "parent missing": ("to the latest copy", 2),
        "long": (None, 1),
    }
    assert {row["message_id"] for row in results if not row["body"]} >= {
        "no text",
        "long",
    }


def test_transcripts_are_split_into_parts_and_escape_special_tokens(spark):
    turns = [
        (7, 2, None, "c"),
        (7, 0, "user", "a<|end|>"),
        *[(7, 1, "assistant", None)] * 2,
    ]
    linked_df = table(
        spark, "conversation_id long, position long, role string, body string", turns
    )
    assert collect_rows(build_transcripts(linked_df, turns_per_part=2)) == [
        (7, 0, 2, "<|user|>\na< |end|><|end|>\n<|assistant|>\n<|end|>\n"),
        (7, 1, 1, "<|unknown|>\nc<|end|>\n"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_records(link_conversations(make_messages(spark))) == []
