"""Detect licence texts and notices using conditional compression.

The words around each cue (a legal keyword) form a candidate block. Each block is compressed once
as a baseline and once with each template as a raw Zstandard dictionary. Larger byte savings mean
more shared text, so templates are ranked by savings and verified in that order with a word-level
diff. A template is skipped only if it cannot match or cannot outscore a verified match. Case,
punctuation, comment markers and line breaks are ignored.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from difflib import Match, SequenceMatcher
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort

from salesmart.llm.frames import map_texts
from salesmart.llm.license_texts import TEMPLATES

CUE_PATTERN = (
    "licen[cs]|copyright|permission|redistribut|warrant|reserved|commons|domain"
)

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
# Terms that distinguish one licence from another, so they must match the template exactly.
_LICENSE_NAME_PATTERN = (
    "mit|isc|bsd|apache|mozilla|gnu|lesser|affero|cc0?|nc|nd|sa"
    "|noncommercial|noderivatives|sharealike"
)
_KEY_TERMS = re.compile(_LICENSE_NAME_PATTERN)
# In short notices or after "version", numbers are not list markers and words like "not" matter.
_SHORT_NOTICE_KEY_TERMS = re.compile(
    rf"{_LICENSE_NAME_PATTERN}|v?\d[\d.]*|not?|never|all|rights|reserved|under"
)
_SHORT_NOTICE_WORDS = 20
# Lower levels use greedy parsing, which can cost more bytes than a short notice saves.
_COMPRESSION_LEVEL = 16
# Pad blocks and templates, since Zstandard does not search the last input bytes for matches.
_PADDING = b"\0" * 16


class Notice(NamedTuple):
    """A licence match at code point offsets ``start:end`` of a text.

    ``differences`` lists missing template words as ``-words`` and extra words as ``+words``.
    ``similarity`` is the fraction of matching words across the template and the matched span.
    """

    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    differences: list[str]


_NOTICES_SCHEMA = (
    "array<struct<license: string, start: long, end: long, saved_bytes: long,"
    " similarity: double, differences: array<string>>>"
)
_NOTICE_FIELD_TYPES = (
    pa.string(),
    *[pa.int64()] * 3,
    pa.float64(),
    pa.list_(pa.string()),
)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.8,
    cue_pattern: str = CUE_PATTERN,
) -> DataFrame:
    """Add ``notices`` (see :class:`Notice`) in text order and the sorted, distinct ``licenses``.

    ``templates`` maps each licence to its texts, each of which must contain a ``cue_pattern`` match.
    Overlapping matches are resolved by similarity-weighted length, then by licence ID.

    Each text is scanned independently and in full. Duplicate rows are preserved and no other
    column is used. Both arrays are empty for null or empty texts.
    """
    scanner = LicenseScanner(templates, min_similarity, cue_pattern)

    def scan_batch(texts: pa.Array) -> pa.Array:
        notices = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, cue_pattern, ignore_case=True)
        ).tolist():
            notices[row] = scanner.scan(texts[row].as_py())
        return pa.array(
            notices, pa.list_(pa.struct(zip(Notice._fields, _NOTICE_FIELD_TYPES)))
        )

    scanned_df = docs.withColumn("notices", map_texts(scan_batch, _NOTICES_SCHEMA))
    return scanned_df.withColumn(
        "licenses", array_sort(array_distinct("notices.license"))
    )


class _Template:
    """A tokenized licence template. Its compressor is created lazily on the executor."""

    def __init__(self, license_id: str, text: str) -> None:
        self.license = license_id
        self.words = [_normalize_word(word) for word in _WORD_PATTERN.findall(text)]

    @cached_property
    def _compressor(self) -> zstandard.ZstdCompressor:
        zstd_dict = zstandard.ZstdCompressionDict(
            _encode_words(self.words), zstandard.DICT_TYPE_RAWCONTENT
        )
        return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, zstd_dict)

    def compressed_size(self, block: bytes) -> int:
        return len(self._compressor.compress(block))


class LicenseScanner:
    """Detects licence notices in individual texts."""

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        min_similarity: float = 0.8,
        cue_pattern: str = CUE_PATTERN,
    ) -> None:
        self._cue = re.compile(cue_pattern, re.IGNORECASE)
        self._min_similarity = min_similarity
        entries = [
            (name, text) for name in sorted(templates) for text in templates[name]
        ]
        if licenses_without_cues := [
            name for name, text in entries if not self._cue.search(text)
        ]:
            raise ValueError(
                f"No cue would find a wording of {', '.join(licenses_without_cues)}."
            )
        self._no_template = _Template("", "")

        # Short notices use smaller blocks, since compression noise hides their savings in large
        # ones. They are scanned last to avoid matching inside a full licence text.
        all_templates = [_Template(*entry) for entry in entries]
        full_texts = [
            template
            for template in all_templates
            if len(template.words) > _SHORT_NOTICE_WORDS
        ]
        short_notices = [
            template for template in all_templates if template not in full_texts
        ]
        self._families = [family for family in (full_texts, short_notices) if family]

    def scan(self, text: str) -> list[Notice]:
        """Return verified, non-overlapping notices sorted by start offset."""
        matches = list(_WORD_PATTERN.finditer(text))
        starts = [match.start() for match in matches]
        cue_indices = [
            bisect_right(starts, cue.start()) - 1 for cue in self._cue.finditer(text)
        ]
        matched_mask = np.zeros(len(matches), bool)

        notices = []
        for family in self._families:
            radius = int(
                max(len(template.words) for template in family) / self._min_similarity
            )
            for block_start, block_end in _find_candidate_ranges(cue_indices, radius):
                words = [
                    _normalize_word(match[0])
                    for match in matches[block_start:block_end]
                ]
                while best := self._best(
                    family, _mask_words(words, matched_mask[block_start:block_end])
                ):
                    start = block_start + best.start
                    end = block_start + best.end
                    matched_mask[start:end] = True
                    notices.append(
                        best._replace(start=starts[start], end=matches[end - 1].end())
                    )
        return sorted(notices, key=lambda notice: notice.start)

    def _best(self, templates: list[_Template], words: list[str]) -> Notice | None:
        """Return the best verified notice in a block, with offsets in words, not code points."""
        block = _encode_words(words)
        baseline_size = self._no_template.compressed_size(block)
        savings = [
            (baseline_size - template.compressed_size(block), template)
            for template in templates
        ]
        vocabulary = set(words)
        verified_notices = []
        best_weight = 0.0
        # Check the full ranking: for an unlisted variant, similar licences may rank highest.
        for saved_bytes, template in sorted(savings, key=lambda entry: -entry[0]):
            n_shared = sum(word in vocabulary for word in template.words)
            if (
                not n_shared
                or _weight_upper_bound(len(template.words), n_shared) < best_weight
            ):
                continue
            if notice := self._confirm(template, words, n_shared, saved_bytes):
                verified_notices.append(notice)
                best_weight = max(best_weight, _notice_weight(notice))
        return min(
            verified_notices,
            key=lambda notice: (-_notice_weight(notice), notice.license),
            default=None,
        )

    def _confirm(
        self, template: _Template, words: list[str], n_shared: int, saved_bytes: int
    ) -> Notice | None:
        expected = template.words
        max_edits = int(len(expected) * (1 / self._min_similarity - 1) * 2)
        if len(expected) - n_shared > max_edits:
            return None

        # Anchor on the longest matching block, then align the template within a window around it.
        anchor = SequenceMatcher(
            None, expected, words, autojunk=False
        ).find_longest_match()
        offset = max(0, anchor.b - anchor.a - max_edits)
        window = words[offset : anchor.b - anchor.a + len(expected) + max_edits]
        matches = _trim_matches(
            SequenceMatcher(None, expected, window, False).get_matching_blocks()[:-1]
        )
        start = matches[0].b
        end = matches[-1].b + matches[-1].size
        similarity = (
            2 * sum(match.size for match in matches) / (len(expected) + end - start)
        )

        differences = []
        expected_pos = 0
        window_pos = start
        is_short = len(expected) <= _SHORT_NOTICE_WORDS
        for expected_start, window_start, size in [*matches, (len(expected), end, 0)]:
            missing = expected[expected_pos:expected_start]
            extra = window[window_pos:window_start]
            after_version = expected[expected_pos - 1 : expected_pos] in (
                ["version"],
                ["v"],
            )
            key_terms = (
                _SHORT_NOTICE_KEY_TERMS if is_short or after_version else _KEY_TERMS
            )
            if any(map(key_terms.fullmatch, missing + extra)):
                return None
            edits = (("-", missing), ("+", extra))
            differences += [sign + " ".join(phrase) for sign, phrase in edits if phrase]
            expected_pos = expected_start + size
            window_pos = window_start + size
        if similarity < self._min_similarity:
            return None
        span = offset + start, offset + end
        return Notice(template.license, *span, saved_bytes, similarity, differences)


def _notice_weight(notice: Notice) -> float:
    return (notice.end - notice.start) * notice.similarity**3


def _weight_upper_bound(n_words: int, n_shared: int) -> float:
    """Return a template's maximum possible weight if only ``n_shared`` of its words are present."""
    span_length = max(n_shared, n_words / 2)
    return span_length * (2 * n_shared / (n_words + span_length)) ** 3


def _normalize_word(word: str) -> str:
    return word.lower().replace("licenc", "licens")


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode() + _PADDING


def _mask_words(words: list[str], mask: np.ndarray) -> list[str]:
    return [
        "" if is_masked else word
        for word, is_masked in zip(words, mask.tolist(), strict=True)
    ]


def _find_candidate_ranges(
    cue_indices: list[int], radius: int
) -> Iterator[tuple[int, int]]:
    """Yield ranges covering ``radius`` words on each side of every cue, grouping nearby cues."""
    for _, group in groupby(cue_indices, lambda index: index // radius):
        indices = list(group)
        yield max(0, indices[0] - radius), indices[-1] + radius + 1


def _trim_matches(matches: list[Match]) -> list[Match]:
    """Drop leading and trailing matches separated from the rest by more than twice their length."""
    while len(matches) > 1 and matches[1].b - matches[0].b > 3 * matches[0].size:
        matches = matches[1:]
    while (
        len(matches) > 1
        and matches[-1].b - matches[-2].b - matches[-2].size > 2 * matches[-1].size
    ):
        matches = matches[:-1]
    return matches
