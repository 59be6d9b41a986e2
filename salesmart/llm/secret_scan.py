"""Detect and redact credentials in prose, source code and configuration files.

Three regex patterns match common secret formats. In addition, a lexer parses assignments into a
target name and its operands, constants are propagated through references and concatenations,
and each literal is scored by the most sensitive name that it flows into. This catches cases like
``a = "x9!kq"; b = a + "7Zp$w"; db_password = b``, which the patterns miss.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from salesmart.llm.frames import map_texts

# Secret kind -> (regex, minimum secret length). The last capture group of each regex is the
# secret itself.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, "literal")

# How strongly a name's suffix indicates that its value is a secret.
_SENSITIVE_SUFFIX_SCORES = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "pwd": 0.9,
    "pass": 0.8,
    "secret": 1.0,
    "credential": 0.9,
    "token": 0.9,
    "apikey": 1.0,
    "accesskey": 1.0,
    "accountkey": 1.0,
    "secretkey": 1.0,
    "privatekey": 1.0,
    "signingkey": 1.0,
    "encryptionkey": 1.0,
    "authorization": 0.8,
    "auth": 0.6,
    "salt": 0.6,
    "key": 0.4,
}
# Trailing words that are ignored when scoring a name, as in ``secret_value``.
_QUALIFIERS = {
    "value",
    "string",
    "str",
    "text",
    "hex",
    "base",
    "b",
    "prod",
    "dev",
    "old",
    "new",
}
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"(?i)change_?me|(?:your|example|dummy)[\w -]*|placeholder|redacted|password|required"
    r"|none|null|true|false|<.*>|\[.*\]|\{\{.*\}\}|%\(?\w*\)?s"
)

_NAME = r"[A-Za-z_][\w.-]*"
_ASSIGNMENT_OPERATOR = r"[ \t]*(?::=|=>|=(?!=)|:(?![:/]))[ \t]*"
_ASSIGNMENT_TARGET = re.compile(
    rf"""
      \#define[ \t]+(?P<macro>{_NAME})[ \t]+
    | <(?P<element>{_NAME})>(?=[^<\n]*</)
    | (?:set|put)\w{{0,20}}\(["'](?P<setting>{_NAME})["'],[ \t]*
    | (?:name|key)=["'](?P<attribute>{_NAME})["'][ \t]+value=
    | ["'](?P<key>{_NAME})["']\]?{_ASSIGNMENT_OPERATOR}
    | (?<![\w.-])-{{0,2}}(?P<variable>{_NAME})(?::[ ]&?[\w\[\]]+(?=[ ]=[ ]))?{_ASSIGNMENT_OPERATOR}
    """,
    re.ASCII | re.VERBOSE,
)
_OPERAND = re.compile(
    r"""
      [bfru]{0,2}(?:
          "{3}(?P<long_double>[\s\S]*?)"{3} | '{3}(?P<long_single>[\s\S]*?)'{3}
        | "(?P<double>[^"\\\n]*(?:\\.[^"\\\n]*)*)" | '(?P<single>[^'\\\n]*(?:\\.[^'\\\n]*)*)'
        | `(?P<backtick>[^`]*)` )
    | (?P<bare>(?:\$\{[\w.]+\}|[^\s"'`,;&?<>(){}\[\]]+)+)
    """,
    re.ASCII | re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(r"[ \t]*(?:\+|\|\||\.\.?(?= )|or(?= ))\s*")
_INTERPOLATION = re.compile(r"\$?\{([\w.]+)\}|\$(\w+)", re.ASCII)
_IDENTIFIER = re.compile(r"[A-Za-z_.]+")
_LINE_END = re.compile(r"[ \t]*(?:[\r\n#;<]|\Z)")


class Secret(NamedTuple):
    """A detected secret: its span in code points (end exclusive) and its assignment target.

    ``lead`` is the length in code points of the matched prefix, such as ``token = "``.
    """

    kind: str
    start: int
    end: int
    score: float = 1.0
    target: str | None = None
    lead: int = 0


_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double, target: string, lead: long>>"
_SPAN_FIELD_TYPES = (
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.float64(),
    pa.string(),
    pa.int64(),
)


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``secrets`` column of :class:`Secret` spans, ordered by start, then ``SECRET_KINDS``.

    Each entry in ``SECRET_PATTERNS`` reports its leftmost non-overlapping matches with score 1.
    Any other span that reaches ``min_score`` is reported as a ``literal``. Its score is the
    sensitivity of a name that it flows into, weighted by the entropy of that name's value.

    Each text is scanned independently and in full, so duplicate rows are preserved and other
    columns do not affect the result. Null or empty text produces no spans.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans = [[] for _ in range(len(texts))]
        for row, text in _find_candidate_rows(texts):
            spans[row] = scan(text, min_score)
        return pa.array(
            spans, pa.list_(pa.struct(zip(Secret._fields, _SPAN_FIELD_TYPES)))
        )

    return docs.withColumn("secrets", map_texts(scan_batch, _SPANS_SCHEMA))


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", min_score: float = 0.5
) -> DataFrame:
    """Replace the spans of ``text`` reported by :func:`find_secrets` with ``mask``.

    Overlapping or adjacent spans share one mask. Nulls and texts without secrets are unchanged.
    """
    redacted = map_texts(partial(_redact, mask=mask, min_score=min_score), "string")
    return docs.withColumn("text", coalesce(redacted, "text"))


def scan(text: str, min_score: float = 0.5) -> list[Secret]:
    """Return the secrets in a single text, sorted by position."""
    secrets = [
        Secret(
            kind,
            *match.span(match.re.groups),
            lead=len(match[0]) - len(match[match.re.groups]),
        )
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.re.groups]) >= min_length
    ]
    matched_spans = {(secret.start, secret.end) for secret in secrets}
    for literal in _score_literals(text):
        if (
            literal.score >= min_score
            and (literal.start, literal.end) not in matched_spans
        ):
            secrets.append(literal)
    return sorted(
        secrets,
        key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind), secret.end),
    )


def _find_candidate_rows(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Prefilter to rows matching a pattern or sensitive word. No other row can contain a secret."""
    patterns = "|".join(pattern for pattern, _ in SECRET_PATTERNS.values())
    is_candidate = pc.match_substring_regex(
        texts, f"{patterns}|(?i:{'|'.join(_SENSITIVE_SUFFIX_SCORES)})"
    )
    return ((row, texts[row].as_py()) for row in np.flatnonzero(is_candidate).tolist())


def _redact(texts: pa.Array, mask: str, min_score: float) -> pa.Array:
    """Return each text with its secrets masked, or null if it has none."""
    redacted = [None] * len(texts)
    for row, text in _find_candidate_rows(texts):
        clean_parts, cursor = [], 0
        for secret in scan(text, min_score):
            if secret.start > cursor or not clean_parts:
                clean_parts.append(text[cursor : secret.start])
            cursor = max(cursor, secret.end)
        if clean_parts:
            redacted[row] = mask.join([*clean_parts, text[cursor:]])
    return pa.array(redacted, pa.string())


@dataclass
class _Assignment:
    """A parsed assignment: its target name, literal spans and the assignments it references."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["_Assignment"] = field(default_factory=list)
    length: float = 0.0
    alphabet: frozenset[str] = frozenset()
    best_use: tuple[float, str] = (0.0, "")

    def add_literal(self, text: str, start: int, end: int) -> None:
        value = text[start:end]
        is_sentence = value.count(" ") >= max(2, len(value) / 12)
        if value.strip() and not is_sentence and not _PLACEHOLDER.fullmatch(value):
            self.literals.append((start, end))
            self.length += len(value)
            self.alphabet |= set(value)

    def add_source(self, source: "_Assignment") -> None:
        self.sources.append(source)
        self.length += source.length
        self.alphabet |= source.alphabet

    def score(self) -> float:
        """Return the name's sensitivity, discounted if the value has under 32 bits of entropy."""
        if len(self.alphabet) < 2:
            return 0.0
        return _score_name_sensitivity(self.name) * min(
            1.0, self.length * math.log2(len(self.alphabet)) / 32
        )


def _score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORDS.findall(name)]
    while words and words[-1] in _QUALIFIERS:
        words.pop()
    suffixes = ["".join(words[-count:]) for count in (1, 2)]
    suffixes += [suffix.removesuffix("s") for suffix in suffixes]
    return max(_SENSITIVE_SUFFIX_SCORES.get(suffix, 0.0) for suffix in suffixes)


def _score_literals(text: str) -> Iterator[Secret]:
    """Yield each literal with the highest score among the names it flows into, if positive."""
    for assignment in reversed(list(_parse_assignments(text))):
        best_use = max(assignment.best_use, (assignment.score(), assignment.name))
        for source in assignment.sources:
            source.best_use = max(source.best_use, best_use)
        if best_use[0] > 0:
            yield from (
                Secret("literal", *span, *best_use) for span in assignment.literals
            )


def _parse_assignments(text: str) -> Iterator[_Assignment]:
    """Parse assignments in order. A reference resolves to the latest assignment to that name."""
    constants: dict[str, _Assignment] = {}
    position = 0
    while target := _ASSIGNMENT_TARGET.search(text, position):
        assignment = _Assignment(target[target.lastgroup])
        position = target.end()
        for operand in _parse_operands(text, position):
            _add_operand(assignment, operand, constants)
            # A quoted value, such as a connection string, may contain nested assignments.
            position = (
                operand.end() if operand["bare"] else operand.start(operand.lastgroup)
            )
        constants[assignment.name] = assignment
        yield assignment


def _parse_operands(text: str, position: int) -> Iterator[re.Match]:
    """Yield the quoted strings and bare words of the concatenation starting at ``position``."""
    while operand := _OPERAND.match(text, position):
        if operand["bare"] and text.startswith(("(", "["), operand.end()):
            return
        yield operand
        if not (operator := _CONCAT_OPERATOR.match(text, operand.end())):
            return
        position = operator.end()


def _add_operand(
    assignment: _Assignment, operand: re.Match, constants: dict[str, _Assignment]
) -> None:
    text, (start, end) = operand.string, operand.span(operand.lastgroup)
    if word := operand["bare"]:
        if all(name in constants for name in word.split("+")):
            for name in word.split("+"):
                assignment.add_source(constants[name])
            return
        # A plain word counts as a value only at the end of a setting. Elsewhere it is code or prose.
        is_setting = word.isalpha() and _LINE_END.match(text, end)
        if (word.isalpha() or _IDENTIFIER.fullmatch(word)) and not is_setting:
            return
    for reference in _INTERPOLATION.finditer(text, start, end):
        source = constants.get(reference[1] or reference[2])
        if source or reference[1] or reference.span() == (start, end):
            assignment.add_literal(text, start, reference.start())
            start = reference.end()
        if source:
            assignment.add_source(source)
    assignment.add_literal(text, start, end)
