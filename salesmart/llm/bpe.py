"""Encode and decode documents with a byte-level BPE vocabulary in ``tokenizer.json`` format.

Results match the ``tokenizers`` library without added special tokens, truncation or padding.
Token ids come from :mod:`salesmart.llm.bpe_prefixes`. No shuffle is needed: each task encodes
every distinct word in its texts once and gathers the ids with Arrow.

Each row is processed independently and in full, so duplicates are preserved and other columns have
no effect. Null or empty text has no tokens, and null or empty token ids decode to an empty string.
"""

import json
from array import array
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer

from salesmart.llm.arrays import between, flatten, is_whitespace, unflatten
from salesmart.llm.bpe_prefixes import PrefixEncoder
from salesmart.llm.frames import map_texts, iter_slices, with_struct_fields

# The two supported pre-tokenization patterns: one drops whitespace, the other keeps it.
_WORDS_WITHOUT_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDS_WITH_SPACE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LOWERCASE_NORMALIZER = {"type": "Lowercase"}
_NFC_NORMALIZER = {"type": "NFC"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# Size limit for the per-task cache of text chunks and their token ids.
_MAX_CACHE_BYTES = 16 << 20


class BpeCodec:
    """A BPE vocabulary and its pre-tokenization rules. Raises ValueError for unsupported files.

    The file is read when the codec is constructed, and its contents are serialized with the tasks.
    """

    def __init__(self, path: str | Path) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        self._word_pattern = regex.compile(_validate_and_get_word_pattern(spec))
        self._lowercase = _LOWERCASE_NORMALIZER in _get_component_steps(
            spec["normalizer"], "normalizers"
        )
        tokenizer = Tokenizer.from_file(str(path))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_regex = "|".join(
            map(regex.escape, sorted(self._special_ids, key=len, reverse=True))
        )
        self._special_pattern = regex.compile(f"({special_regex})")
        self._special_starts = {token[0] for token in self._special_ids}

        alphabet = _bytes_to_unicode()
        self._byte_of = {char: byte for byte, char in enumerate(alphabet)}
        word_suffix = spec["model"].get("end_of_word_suffix")
        self._word_end_offset = len(alphabet) if word_suffix else 0
        symbols = alphabet + [char + word_suffix for char in alphabet if word_suffix]
        tokens, merges = _index_merges(symbols, spec["model"]["merges"])
        vocabulary = spec["model"]["vocab"]
        if not vocabulary.keys() >= set(tokens):
            raise ValueError("The vocabulary lacks a byte or the result of a merge.")
        self._ids = [vocabulary[token] for token in tokens]
        self._encoder = PrefixEncoder(len(symbols), merges)
        self._known_chunks = self._known_ids = pa.array([], pa.large_binary())

        # Without a decoder, decoding joins the raw vocabulary entries with spaces.
        self._separator, to_bytes = (
            (b"", self._bytes) if spec["decoder"] else (b" ", str.encode)
        )
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._token_texts = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed as little-endian unsigned 32-bit integers."""
        data, offsets = flatten(texts)
        bounds = _find_chunk_boundaries(data, offsets)
        packed, chunk_offsets = flatten(self._encode_chunks(unflatten(data, bounds)))
        return unflatten(packed, chunk_offsets[np.searchsorted(bounds, offsets)]).cast(
            pa.binary()
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each packed sequence. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        packed, offsets = flatten(packed_ids)
        ids = packed.view("<u4")
        tokens = self._token_texts.take(
            pa.array(ids, mask=ids >= len(self._token_texts))
        )
        unknown_indices = np.flatnonzero(tokens.is_null())
        offsets = offsets // 4 - np.searchsorted(unknown_indices, offsets // 4)
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(
            token_lists, pa.scalar(self._separator, pa.large_binary())
        ).to_pylist()
        return pa.array((text.decode(errors="replace") for text in joined), pa.string())

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's packed ids, encoding only chunks missing from the task's cache."""
        if self._known_chunks.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES:
            # Frequent chunks tend to appear early, so evict the newer half of the cache.
            half = len(self._known_chunks) // 2
            self._known_chunks, self._known_ids = (
                self._known_chunks[:half],
                self._known_ids[:half],
            )
        n_cached = len(self._known_chunks)
        dict_encoded = pa.concat_arrays(
            [self._known_chunks, chunks]
        ).dictionary_encode()
        new_chunks = (
            dict_encoded.dictionary[n_cached:]
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
        )
        new_ids = pa.array(map(self._encode_chunk, new_chunks), pa.large_binary())
        self._known_chunks = dict_encoded.dictionary
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(dict_encoded.indices[n_cached:])

    def _encode_chunk(self, chunk: str) -> bytes:
        if self._special_starts.isdisjoint(chunk):
            return self._encode_plain(chunk)
        return b"".join(
            (
                self._special_ids[part].to_bytes(4, "little")
                if index % 2
                else self._encode_plain(part)
            )
            for index, part in enumerate(self._special_pattern.split(chunk))
        )

    def _encode_plain(self, chunk: str) -> bytes:
        return b"".join(map(self._encode_word, self._words(chunk)))

    def _words(self, chunk: str):
        if chunk.isascii() or max(chunk) <= "\xff":
            normalized = chunk.lower() if self._lowercase else chunk
            return map(str.encode, self._word_pattern.findall(normalized))
        # Unicode versions differ beyond Latin-1, so defer to the tokenizers library's own tables.
        normalized = (
            self._normalizer.normalize_str(chunk) if self._normalizer else chunk
        )
        return (
            self._bytes(word)
            for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
        )

    def _encode_word(self, word: bytes) -> bytes:
        symbols = list(word)
        symbols[-1] += self._word_end_offset
        return array(
            "I", map(self._ids.__getitem__, self._encoder.encode(symbols))
        ).tobytes()

    def _bytes(self, chars: str) -> bytes:
        return bytes(map(self._byte_of.__getitem__, chars))


def encode(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add ``token_ids``, packed as little-endian unsigned 32-bit integers, and ``n_tokens``.

    A training data loader can read the ids with ``numpy.frombuffer(token_ids, "<u4")``.
    """
    token_ids = map_texts(codec.encode, "binary")
    return _with_token_count(docs.withColumn("token_ids", token_ids))


def decode(encoded: DataFrame, codec: BpeCodec) -> DataFrame:
    """Decode ``token_ids`` into a new ``decoded`` text column."""

    def decode_batch(packed: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [codec.decode(packed[rows]) for rows in iter_slices(packed)]
        )

    return encoded.withColumn("decoded", arrow_udf(decode_batch, "string")("token_ids"))


def encode_and_decode(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add the :func:`encode` and :func:`decode` columns using one Python worker instead of two."""

    def round_trip(texts: pa.Array) -> pa.Array:
        packed = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [packed, codec.decode(packed)], ["token_ids", "decoded"]
        )

    result_struct = map_texts(round_trip, "token_ids binary, decoded string")
    return _with_token_count(with_struct_fields(docs, result_struct))


def _with_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("n_tokens", (octet_length("token_ids") / 4).cast("long"))


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets that never fall inside a word. Most resulting chunks hold one word.

    Splits occur before the last whitespace character preceding other text, and between a lowercase
    letter and a period or comma.
    """
    is_space = is_whitespace(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary[1:-1] = between(data[:-1], "a", "z") & is_punctuation[1:]
    spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    is_boundary[spaces[~np.isin(data[spaces + 1], _UNICODE_SPACE_LEAD_BYTES)]] = (
        is_boundary[offsets]
    ) = True
    return np.flatnonzero(is_boundary)


def _bytes_to_unicode() -> list[str]:
    """Return each byte's vocabulary character, remapping space and non-printable bytes."""
    placeholders = map(chr, count(256))
    latin1_chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in latin1_chars
    ]


def _index_merges(
    symbols: list[str], merges: list
) -> tuple[list[str], list[tuple[int, int]]]:
    """Return all tokens in merge order, and the merges as pairs of indices into that list."""
    token_to_index = {symbol: index for index, symbol in enumerate(symbols)}
    pairs = []
    for merge in merges:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if (
            left not in token_to_index
            or right not in token_to_index
            or left + right in token_to_index
        ):
            raise ValueError("Each merge must make a new token from two earlier ones.")
        pairs.append((token_to_index[left], token_to_index[right]))
        token_to_index[left + right] = len(token_to_index)
    return list(token_to_index), pairs


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _validate_and_get_word_pattern(spec: dict) -> str:
    """Check that the tokenizer's options are supported and return its word pattern."""
    *splits, byte_level = _get_component_steps(
        spec["pre_tokenizer"], "pretokenizers"
    ) or [{"type": None}]
    split_config = {
        "pattern": {"Regex": _WORDS_WITHOUT_SPACE},
        "behavior": "Removed",
        "invert": True,
    }
    keeps_space = byte_level.get("use_regex", True)
    normalizers = [_LOWERCASE_NORMALIZER, _NFC_NORMALIZER] + (
        [] if keeps_space else [_WHITESPACE_NORMALIZER]
    )
    model = spec["model"]
    supported = {
        "model": model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "normalizer": all(
            s in normalizers
            for s in _get_component_steps(spec["normalizer"], "normalizers")
        ),
        "pre_tokenizer": byte_level["type"] == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and splits == ([] if keeps_space else [{"type": "Split", **split_config}]),
        "decoder": not spec["decoder"] or spec["decoder"]["type"] == "ByteLevel",
        "added_tokens": not any(
            any(map(token.get, ("single_word", "lstrip", "rstrip")))
            or (token["normalized"] and spec["normalizer"])
            or regex.search(r"[\s.,]", token["content"])
            for token in spec["added_tokens"]
        ),
    }
    if unsupported := [
        name for name, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(
            f"Unsupported options in the tokenizer's {', '.join(unsupported)}."
        )
    return _WORDS_WITH_SPACE if keeps_space else _WORDS_WITHOUT_SPACE
