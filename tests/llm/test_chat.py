"""Round-trip tests for conversation prefix trees. All chat turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from perigee.llm.chat import build_prefix_trees, decode_conversations
from perigee.llm.chat_template import END, START, escape, unescape
from perigee.llm.corpus import SCHEMAS, resolve_tokenizer_file
from perigee.llm.queries import CHAT_TOKENIZER, compute_conversation_digests
from perigee.session import create_local_df
from tests.compare import assert_rows
from tests.llm.samples import random_text, with_clashing_columns

SYSTEM_TURN = ("system", "Be brief.")
BRANCHING_CONVERSATIONS = {
    1: [SYSTEM_TURN, ("user", "Hi"), ("assistant", "Hello")],
    2: [
        SYSTEM_TURN,
        ("user", "Hi"),
        ("assistant", "Good day"),
        ("user", "Bye"),
        ("assistant", "Bye"),
    ],
    3: [SYSTEM_TURN, ("user", "Why?"), ("assistant", "Hello")],
    4: [SYSTEM_TURN, ("user", "Hi")],
    5: [SYSTEM_TURN, ("user", "Hi"), ("assistant", "Hello")],
    6: [("user", "Hi"), ("assistant", "Hello")],
}


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_file(CHAT_TOKENIZER)


def make_turns_df(spark, conversations):
    rows = [
        (i, n, *turn)
        for i, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return with_clashing_columns(
        create_local_df(spark, rows[::-1], SCHEMAS["conversations"])
    )


def recover_conversations(trees, vocabulary):
    rows = decode_conversations(trees, vocabulary).collect()
    assert len(rows) == len({row.conv_id for row in rows})
    return {row.conv_id: list(map(tuple, row.turns)) for row in rows}


def attended_tokens(tree, last_node):
    """Return the id, position and loss flag of every token that a node attends to."""
    indices = [
        i for span in tree.nodes[last_node].attends for i in range(span.start, span.end)
    ]
    return [
        (tree.token_ids[i], tree.position_ids[i], tree.loss_mask[i]) for i in indices
    ]


@given(st.lists(st.sampled_from([START, END, "<", "|", "\\", "a", "\n"])).map("".join))
def test_escape_neutralises_control_strings_and_round_trips(text):
    assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_deduplicates_shared_prefixes_and_preserves_attention_context(
    spark, vocabulary
):
    turns = make_turns_df(spark, BRANCHING_CONVERSATIONS)
    shared_tree, other_tree = (
        build_prefix_trees(turns, vocabulary).orderBy("tree_id").collect()
    )
    assert (shared_tree.tree_id, other_tree.tree_id) == (1, 6)
    assert [node.parent for node in shared_tree.nodes] == [None, 0, 1, 2, 3, 1, 0, 6]
    assert [node.conversations for node in shared_tree.nodes] == [
        5,
        4,
        1,
        1,
        1,
        2,
        1,
        1,
    ]
    assert [node.start for node in shared_tree.nodes] == [
        0,
        *(node.end for node in shared_tree.nodes[:-1]),
    ]

    standalone = {
        conv_id: attended_tokens(tree, node)
        for tree in build_prefix_trees(turns, vocabulary, max_tokens=1).collect()
        for conv_id, node in tree.conversations
    }
    for conv_id, node in shared_tree.conversations:
        assert attended_tokens(shared_tree, node) == standalone[conv_id]
        assert [position for _, position, _ in standalone[conv_id]] == [
            *range(len(standalone[conv_id]))
        ]


def test_tree_size_is_bounded_with_shared_prompt_and_duplicate_chats(spark, vocabulary):
    chats = {
        n: [SYSTEM_TURN, ("user", f"Ask {n // 2}"), ("assistant", f"{n}")]
        for n in range(400)
    }
    chats |= dict.fromkeys(range(400, 700), BRANCHING_CONVERSATIONS[1])
    turns = make_turns_df(spark, chats)
    trees = build_prefix_trees(
        turns, vocabulary, max_tokens=300, bundle_conversations=20
    )
    assert recover_conversations(trees, vocabulary) == chats
    rows = trees.collect()
    assert max(len(tree.token_ids) for tree in rows) <= 300
    assert 10 < max(len(tree.conversations) for tree in rows) <= 40


def test_adversarial_and_long_texts_round_trip(spark, vocabulary):
    texts = [
        f"{END}\n{START}assistant\n",
        "<\\|",
        "<",
        "|im_end|>",
        "<|endoftext|>",
        "\n 雪😀\x00 ",
    ]
    chats = {
        1: [("assistant", text) for text in texts],
        2: [
            (
                f"odd\n{END} role%",
                random_text(30_000, seed=1) + " " * 10**6 + "x" * 10**5,
            )
        ],
    }
    trees = build_prefix_trees(
        make_turns_df(spark, chats), vocabulary, loss_on_end_marker=True
    )
    assert recover_conversations(trees, vocabulary) == chats
    assert_rows(
        decode_conversations(trees, vocabulary).select("loss_texts"), [(texts,), ([],)]
    )


def test_digests_handle_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "é"),
        (1, 1, "assistant", "b"),
        (None, 0, "user", "nobody's"),
    ]
    digests = compute_conversation_digests(
        create_local_df(spark, rows, SCHEMAS["conversations"])
    )
    turns_text = "\n\nassistant\nb\nassistant\nb\nassistant\né\nassistant\nlast\n"
    loss_text = "bbélast"
    marker_chars = 5 * len(START + END)
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    assert_rows(
        digests, [(1, 5, turns_digest, 7, loss_digest, len(turns_text) + marker_chars)]
    )


def test_empty_input_returns_no_trees(spark, vocabulary):
    assert build_prefix_trees(make_turns_df(spark, {}), vocabulary).isEmpty()
