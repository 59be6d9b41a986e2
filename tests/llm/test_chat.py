"""Tests for chat formatting: role order, loss masks and exact round trips on synthetic turns."""

import random
import re
from itertools import product

import pytest

from salesmart.llm.chat import (
    CHATML,
    ChatTemplate,
    validate_role_order,
    format_chats,
    extract_loss_text,
    parse_turns,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_same_rows, final_plan, rows_of

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}
BRACKET_TEMPLATE = ChatTemplate(
    "[TURN] ", ": ", " [END]", ("[TURN]", "[END]"), escape="\\"
)


def make_turns(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "conv_id long, turn long, role string, text string")
    )


def test_formats_conversation_as_segments_with_loss_mask(spark):
    rows = [(1, 1, "assistant", "Hello."), (1, 0, "user", "Hi")]
    (example,) = format_chats(
        make_turns(spark, rows), ChatTemplate(loss_on_turn_end=True)
    ).collect()
    prompt = "<|im_start|>user\nHi<|im_end|>"
    response = "<|im_start|>assistant\nHello.<|im_end|>"
    assert example.text == f"{prompt}\n{response}\n"
    assert [text for text, loss in example.segments if loss] == [
        "Hello.",
        "<|im_end|>\n",
    ]
    assert example.valid and example.complete


def test_role_order_accepts_exactly_the_valid_sequences_across_chunks(spark):
    orders = [
        "".join(order)
        for length in range(1, 6)
        for order in product(ROLES, repeat=length)
    ]
    rows = [
        (n, turn, ROLES[code], "")
        for n, order in enumerate(orders)
        for turn, code in enumerate(order)
    ]
    allowed_transitions = {"^s", "^u", "su", "ua", "au", "at", "ta", "tt"}
    valid = [
        set(map("".join, zip(f"^{order}", order))) <= allowed_transitions
        for order in orders
    ]
    expected = [
        (n, valid[n], valid[n] and order[-1] == "a") for n, order in enumerate(orders)
    ]
    assert_same_rows(
        rows_of(validate_role_order(make_turns(spark, rows), turns_per_stretch=2)),
        expected,
    )


@pytest.mark.parametrize(
    "template", [CHATML, BRACKET_TEMPLATE], ids=["chatml", "brackets"]
)
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    rng = random.Random(4)
    fragments = [
        template.turn_start,
        template.turn_end,
        *"\n: é🙂",
        "<|",
        "im_end|>",
        "[",
        "END]",
    ]
    fragments += [
        part for pair in template.codes("\n") for part in (*pair, pair[1][1:])
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in "123"]
        for _ in range(150)
    ]
    rows = [
        (n, index, *turn)
        for n, chat in enumerate(chats)
        for index, turn in enumerate(chat)
    ]
    parsed_df = format_chats(make_turns(spark, rows), template).select(
        "conv_id",
        parse_turns("text", template),
        extract_loss_text("segments", template),
    )
    for conv_id, chat, loss_text in rows_of(parsed_df):
        assert list(map(tuple, chat)) == chats[conv_id]
        assert loss_text == "".join(text for role, text in chat if role == "assistant")
    assert parsed_df.count() == len(chats)
    assert not re.search("Python|Pandas|Arrow", final_plan(parsed_df))


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    long_text = "long " * 300_000
    rows = [
        *[(None, 0, "user", None), (None, None, "assistant", long_text)],
        *[(1, 0, None, "c"), (1, 0, "user", "b"), (1, 0, "user", "a")],
        *[(2, 5, "user", "twice")] * 2,
    ]
    examples_df = format_chats(make_turns(spark, rows), turns_per_example=None)
    actual = rows_of(examples_df.select("conv_id", "valid", parse_turns("text")))
    assert {
        conv_id: (valid, list(map(tuple, chat))) for conv_id, valid, chat in actual
    } == {
        None: (True, [("user", ""), ("assistant", long_text)]),
        1: (False, [("user", "a"), ("user", "b"), ("", "c")]),
        2: (False, [("user", "twice")] * 2),
    }
    assert rows_of(format_chats(make_turns(spark, []))) == []


def test_long_conversation_splits_into_examples_sharing_complete_flag(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], "word") for turn in range(20_500)
    ]
    examples_df = format_chats(make_turns(spark, rows)).selectExpr(
        "part", "complete", "size(segments)"
    )
    assert_same_rows(
        rows_of(examples_df), [(n, True, 3000 if n < 20 else 1500) for n in range(21)]
    )


@pytest.mark.parametrize(
    "fault", [{"turn_end": "\n"}, {"escape": "|"}, {"first_roles": ["bot"]}]
)
def test_rejects_unsafe_template(fault):
    with pytest.raises(ValueError):
        ChatTemplate(**fault)
