"""Tests for byte-pair encoding against naive sequential merges and the tokenizers library."""

import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesmart.llm.bpe import BpeCodec, decode, encode
from salesmart.llm.bpe_prefixes import PrefixEncoder
from salesmart.llm.queries import token_digests
from tests.llm.support import EDGE_CASE_TEXTS, documents, sample_rows, tokenizer_path
from tests.support import assert_same_rows, rows_of, sample_data_dir

FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0 　.,'!1²aAéßİΣ漢🙂́\0",
    *(
        "  ",
        "'s",
        "'LL",
        "the",
        "aaaa",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "ΟΔΟΣ",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def codecs(request):
    return BpeCodec(tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


def reference_round_trip(reference: Tokenizer, text: str | None) -> tuple[bytes, str]:
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), reference.decode(
        ids, skip_special_tokens=False
    )


def assert_matches_reference(codecs, texts: list[str]) -> None:
    codec, reference = codecs
    packed = codec.encode(pa.array(texts, pa.string()))
    actual = zip(packed.to_pylist(), codec.decode(packed).to_pylist(), strict=True)
    for text, result in zip(texts, actual, strict=True):
        assert result == reference_round_trip(reference, text), repr(text)


@pytest.mark.parametrize("seed", range(10))
def test_prefix_encoding_matches_sequential_merges(seed):
    rng, merges = random.Random(seed), []
    while len(merges) < 25:
        pair = tuple(min(rng.randrange(3 + len(merges)) for _ in "ab") for _ in "lr")
        merges += [pair] * (pair not in merges)
    encoder = PrefixEncoder(3, merges)
    for _ in range(200):
        symbols = rng.choices(range(3), [5, 2, 1], k=rng.randrange(30))
        merged = "".join(map(chr, symbols))
        for token_id, (left, right) in enumerate(merges, 3):
            merged = merged.replace(chr(left) + chr(right), chr(token_id))
        assert encoder.encode(symbols) == list(map(ord, merged))


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_round_trip_matches_reference_for_arbitrary_text(codecs, texts):
    assert_matches_reference(codecs, texts)


def test_round_trip_matches_reference_for_latin_characters_and_long_words(codecs):
    latin_texts = [f"a{c}B {c}{c} 1{c}.  {c}" for c in map(chr, range(0x250))]
    assert_matches_reference(
        codecs, [*latin_texts, "a" * 30_001, "=" * 5_000, "漢字" * 3_000]
    )


def test_decode_matches_reference_for_unknown_ids_and_invalid_utf8(codecs):
    codec, reference = codecs
    sequences = [[], [999_999], [300, 70_000, 127, 400], [172, 253]]
    packed = pa.array([np.array(ids, "<u4").tobytes() for ids in sequences])
    assert codec.decode(packed).to_pylist() == reference.decode_batch(sequences, False)


def test_round_trip_handles_edge_cases_and_empty_input(spark, codecs):
    codec, reference = codecs
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS])
    decoded = decode(encode(docs, codec), codec).select("token_ids", "decoded")
    assert_same_rows(
        rows_of(decoded),
        [reference_round_trip(reference, text) for text in EDGE_CASE_TEXTS],
    )
    assert rows_of(encode(documents(spark, []), codec)) == []


def test_rejects_unsupported_tokenizer_options(tmp_path):
    spec = json.loads(Path(tokenizer_path()).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="normalizer"):
        BpeCodec(tmp_path / "other.json")


def test_token_digests_match_reference_on_sample_data(spark):
    reference = Tokenizer.from_file(tokenizer_path())
    expected = []
    for row in sample_rows("documents"):
        packed, decoded = reference_round_trip(reference, row["text"])
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed, decoded.encode())
        )
        expected.append((row["doc_id"], len(packed) // 4, *digests))
    assert_same_rows(
        rows_of(token_digests(spark, sample_data_dir("sf0.001"))), expected
    )
