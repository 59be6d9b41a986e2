"""Turning conversations into training text with a loss mask, in SQL functions only.

A :class:`ChatTemplate` declares how a turn is marked, whose words are learned, and which role may
follow which. The last is a finite-state machine whose state is the role that spoke last.

Turns are rows of ``conv_id``, ``turn``, ``role`` and ``text``. They are ordered by turn, then by
role and text, with a null turn or role last. A null role or text is written as empty, a repeated
row is a turn of its own, and the rows with a null ``conv_id`` form one conversation.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    flatten,
    floor,
    isnull,
    left,
    length,
    lit,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from salesmart.functions.columns import ColumnOrName, as_column, row_count
from salesmart.llm.frames import sanitize_text
from salesmart.operators.frames import union_and_group
from salesmart.operators.joins import skew_join

_REJECTED, _START = 0, 1
# Private-use characters number the escaped strings, as no control string contains one.
_FIRST_ESCAPE_CODE_POINT = 0xE000


def _default_role_transitions() -> dict[str, tuple[str, ...]]:
    return {
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Inside roles and texts, each of the ``control_strings`` is replaced by ``escape`` and a code
    character, so that no text can forge a turn. The defaults are the ChatML format.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    control_strings: Sequence[str] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    first_roles: Sequence[str] = ("system", "user")
    next_roles: Mapping[str, Sequence[str]] = field(
        default_factory=_default_role_transitions
    )
    last_roles: Sequence[str] = ("assistant",)
    loss_roles: Sequence[str] = ("assistant",)
    loss_on_turn_end: bool = False

    def __post_init__(self) -> None:
        for marker in (self.turn_start, self.turn_end):
            if not any(control in marker for control in self.control_strings):
                raise ValueError(f"The marker {marker!r} holds no control string.")
        if len(self.escape) != 1 or self.escape in "".join(
            [*self.control_strings, self.role_end]
        ):
            raise ValueError(
                "The escape must be one character that no control string holds."
            )
        if not self.role_end:
            raise ValueError("The role needs a marker at its end.")
        named = {*self.first_roles, *self.last_roles}.union(*self.next_roles.values())
        if unknown := named - self.next_roles.keys():
            raise ValueError(f"next_roles lacks the roles {sorted(unknown)}.")

    def codes(self, *further: str) -> list[tuple[str, str]]:
        """The strings to escape, in order, each with what stands for it."""
        strings = [self.escape, *self.control_strings, *further]
        return [
            (text, self.escape + chr(_FIRST_ESCAPE_CODE_POINT + n))
            for n, text in enumerate(strings)
        ]


CHATML = ChatTemplate()


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_example: int | None = 1_000,
) -> DataFrame:
    """Training examples: ``conv_id``, ``part``, ``segments``, their joined ``text``, and verdicts.

    A segment is a piece of output ``text`` and whether it is under the ``loss``. An example covers
    ``turns_per_example`` consecutive turn numbers, so no task gathers a huge conversation. With
    None, each conversation is one example and has to fit in one row.

    Conversations in the wrong order are formatted too, and every example carries ``valid`` and
    ``complete`` from :func:`check_order`. The texts are shuffled once.
    """
    number = floor(col("turn") / turns_per_example) if turns_per_example else lit(0)
    part = number.cast("long").alias("part")
    emitted = turns.select(
        "conv_id",
        part,
        "turn",
        "role",
        _build_turn_segments(template).alias("segments"),
    )
    parts = turns.select("conv_id", part).distinct()
    verdicts = skew_join(
        parts, validate_role_order(turns, template), "conv_id", null_safe=True
    )

    in_order = array_compact(_collect_sorted(["turn", "role"], "segments")["segments"])
    examples = union_and_group(["conv_id", "part"], emitted, verdicts).agg(
        flatten(in_order).alias("segments"),
        *(F.max(verdict).alias(verdict) for verdict in ("valid", "complete")),
    )
    return examples.withColumn("text", array_join("segments.text", ""))


def validate_role_order(
    turns: DataFrame, template: ChatTemplate = CHATML, turns_per_stretch: int = 10_000
) -> DataFrame:
    """Per ``conv_id``, whether its roles are in ``valid`` order and also ``complete``.

    A conversation is complete if it is valid and ends with one of the template's last roles. An
    unknown or null role is never valid.

    The machine first runs over each stretch of turn numbers from every state at once, which
    reduces the stretch to a table from entry state to exit state. Chaining these tables gives
    the conversation's last state, so even a huge conversation is checked by many tasks.
    """
    states = {role: state for state, role in enumerate(template.next_roles, _START + 1)}
    allowed = [(), template.first_roles, *template.next_roles.values()]
    moves = [
        (state, states[role]) for state, roles in enumerate(allowed) for role in roles
    ]
    state_of_role = create_map(
        *(lit(cell) for entry in states.items() for cell in entry)
    )

    def may_move(source: Column, target: Column) -> Column:
        return (source * len(allowed) + target).isin(
            [a * len(allowed) + b for a, b in moves]
        )

    def step(state: Column, turn: Column) -> Column:
        spoke = turn["state"]
        legal = may_move(state, spoke) & (
            (turn["copies"] == 1) | may_move(spoke, spoke)
        )
        return when(legal, spoke).otherwise(_REJECTED)

    distinct = turns.groupBy("conv_id", "turn", "role").agg(row_count().alias("copies"))
    spoken = _collect_sorted(
        ["turn", "role"], state_of_role[col("role")].alias("state"), "copies"
    )
    stretch = floor(col("turn") / turns_per_stretch).alias("stretch")
    stretches = distinct.groupBy("conv_id", stretch).agg(spoken.alias("spoken"))

    every_state = sequence(lit(0), lit(len(allowed) - 1))
    exits = transform(every_state, lambda state: aggregate("spoken", state, step))
    tables = _collect_sorted(["stretch"], exits.alias("exits"))
    last = aggregate(tables, lit(_START), lambda state, table: table["exits"][state])
    ended = stretches.groupBy("conv_id").agg(last.alias("state"))
    return ended.select(
        "conv_id",
        (col("state") != _REJECTED).alias("valid"),
        col("state")
        .isin([states[role] for role in template.last_roles])
        .alias("complete"),
    )


def parse_turns(text: ColumnOrName, template: ChatTemplate = CHATML) -> Column:
    """Parse formatted text back into an array of each turn's original ``role`` and ``text``."""

    def read_turn(marked: Column) -> Column:
        body = left(marked, length(marked) - len(template.turn_end))
        fields = split(body, re.escape(template.role_end), 2)
        return struct(
            _unescape_text(fields[0], template.codes(template.role_end[0])).alias(
                "role"
            ),
            _unescape_text(fields[1], template.codes()).alias("text"),
        )

    pieces = split(text, re.escape(template.turn_start))
    return transform(F.filter(pieces, lambda _, index: index > 0), read_turn)


def extract_loss_text(
    segments: ColumnOrName, template: ChatTemplate = CHATML
) -> Column:
    """All text under the loss, in order and unescaped."""
    learned = F.filter(as_column(segments), lambda segment: segment["loss"])
    return _unescape_text(array_join(learned["text"], ""), template.codes())


def _build_turn_segments(template: ChatTemplate) -> Column:
    """What the machine emits for a turn: its header, its escaped text and its end marker."""
    learned = coalesce(col("role").isin(*template.loss_roles), lit(False))
    role = _escape_text(sanitize_text("role"), template.codes(template.role_end[0]))
    segments = [
        (concat(lit(template.turn_start), role, lit(template.role_end)), lit(False)),
        (_escape_text(sanitize_text(), template.codes()), learned),
        (lit(template.turn_end), learned & lit(template.loss_on_turn_end)),
    ]
    return array(
        *(struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )


def _collect_sorted(keys: Sequence[str], *values: ColumnOrName) -> Column:
    """Aggregate: structs that hold the values, sorted by the keys, nulls last, and the values."""
    order = [
        part for key in keys for part in (isnull(key).alias(f"no_{key}"), col(key))
    ]
    return sort_array(collect_list(struct(*order, *values)))


def _escape_text(text: Column, codes: list[tuple[str, str]]) -> Column:
    for plain, code in codes:
        text = replace(text, lit(plain), lit(code))
    return text


def _unescape_text(text: Column, codes: list[tuple[str, str]]) -> Column:
    for plain, code in reversed(codes):
        text = replace(text, lit(code), lit(plain))
    return text
