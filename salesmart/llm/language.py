"""Word-level language identification with a linear-chain conditional random field (CRF).

A word is a sequence of letters. Its features are its prefixes and suffixes, its byte bigrams and
trigrams, and the set of languages whose lexicon contains it. Learned transition scores favour the
same language for adjacent words unless the features indicate a switch. Forward-backward computes
per-word language probabilities, and a document gets the language with the highest expected count.

Labels are only available per document, so the model is trained on synthetic code-switched
sequences built by concatenating spans sampled from the documents.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, greatest, length, lit, nullif, substring

from salesmart.llm.arrays import (
    changes,
    sliding_uint64,
    flatten,
    hash_spans,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    find_runs,
    segment_sums,
    unflatten,
)
from salesmart.llm.crf import forward_backward
from salesmart.llm.frames import (
    balanced_sample,
    map_texts,
    sanitize_text,
    with_struct_fields,
)

UNDETERMINED = "und"

_FEATURE_BITS = 17
_LONGEST_AFFIX = 4
_LEXICON_MIN_DOCUMENTS = 3
_TRAINING_STEPS = 60
_SPANS_PER_STEP = 160
_MEAN_SPAN_WORDS = 20
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.5


class _WordSpans(NamedTuple):
    """A tokenized batch of texts, with each word stored as a span of the lowercased bytes."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: weights per hashed feature and language, transition scores, and the lexicon.

    ``lexicon`` holds sorted word hashes. ``lexicon_tags`` holds a hash of each word's language set.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    lexicon_tags: np.ndarray


def fit_language_model(
    labelled_df: DataFrame, max_documents: int = 2_000, excerpt_chars: int = 1_500
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``. ``doc_id`` is used only for sampling.

    The model is fitted to the middle ``excerpt_chars`` characters of at most ``max_documents``
    documents, balanced across languages. Rows with a null ``lang`` or no letters are ignored.
    If no rows remain, the returned model has no languages.
    """
    text = sanitize_text()
    start = greatest(floor((length(text) - excerpt_chars) / 2), lit(0)).cast("int") + 1
    excerpt = substring(text, start, excerpt_chars).alias("text")
    sample = balanced_sample(
        labelled_df.select("doc_id", "lang", excerpt), "lang", max_documents
    )

    words = _split_words(sample["text"].combine_chunks())
    nonempty_rows = np.flatnonzero(np.diff(words.offsets))
    languages, labels = np.unique(
        sample["lang"].to_numpy()[nonempty_rows], return_inverse=True
    )
    words = words._replace(offsets=np.unique(words.offsets))
    model = LanguageModel(
        tuple(languages),
        np.zeros((1 << _FEATURE_BITS, len(languages)), np.float32),
        np.zeros((len(languages), len(languages))),
        *_build_lexicon(words, labels),
    )
    if len(languages) > 1:
        _train(model, words, labels)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the expected fraction of words in the predicted language.

    Predictions use the full text and no other column, so duplicate rows get identical results.
    Ties are broken by language name. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if the model has no languages.
    """
    return with_struct_fields(docs, _prediction_column(model))


def with_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``, which groups consecutive words with the same predicted ``lang``.

    ``start`` and ``end`` are code point offsets, end exclusive. The array is empty for rows where
    :func:`identify_language` returns ``und``.
    """
    return_type = "array<struct<lang: string, start: long, end: long>>"
    return docs.withColumn(
        "lang_spans", map_texts(partial(_predict_spans, model), return_type)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose top language scores at least ``min_score``, leaving their columns unchanged.

    The default threshold keeps texts split evenly between two languages. If the model has no
    languages, scoring is skipped and only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(sanitize_text().rlike(r"\p{L}"))
    prediction = _prediction_column(model)
    return docs.where(nullif(prediction["score"], lit(0.0)) >= min_score)


def _prediction_column(model: LanguageModel) -> Column:
    return map_texts(partial(_predict, model), "lang_pred string, score double")


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    words = _split_words(texts)
    expected_counts = segment_sums(
        _predict_probabilities(model, words), words.offsets, np.float64
    )
    scores = expected_counts / np.maximum(np.diff(words.offsets), 1)[:, None]
    # Round off floating-point noise, which varies with a text's position in the batch.
    scores = np.column_stack([np.zeros(len(texts)), scores.round(6)])
    predictions = pa.array([UNDETERMINED, *model.languages]).take(scores.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [predictions, pa.array(scores.max(axis=1))], ["lang_pred", "score"]
    )


def _predict_spans(model: LanguageModel, texts: pa.Array) -> pa.Array:
    words = _split_words(texts if model.languages else pa.repeat("", len(texts)))
    labels = (
        _predict_probabilities(model, words).argmax(axis=1)
        if len(words.starts)
        else words.starts
    )
    word_to_text = owners(words.offsets)
    first_indices = np.flatnonzero(changes(labels) | changes(word_to_text))
    last_indices = np.append(first_indices, len(labels))[1:] - 1

    char_offsets = lengths_to_offsets(words.data & 0xC0 != 0x80)
    text_starts = char_offsets[words.text_offsets[word_to_text[first_indices]]]
    fields = {
        "lang": pa.array(model.languages, pa.string()).take(labels[first_indices]),
        "start": pa.array(char_offsets[words.starts[first_indices]] - text_starts),
        "end": pa.array(char_offsets[words.ends[last_indices]] - text_starts),
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(first_indices, words.offsets), spans
    )


def _predict_probabilities(model: LanguageModel, words: _WordSpans) -> np.ndarray:
    """Return per-word language probabilities. Features are scored once per distinct word."""
    if not model.languages:
        return np.zeros((len(words.starts), 0))
    encoded = pa.array(words.hashes).dictionary_encode()
    vocab_ids = encoded.indices.to_numpy()
    distinct_indices = np.zeros(len(encoded.dictionary), np.int64)
    distinct_indices[vocab_ids] = np.arange(len(vocab_ids))
    scores = _score_features(
        model, *_extract_features(model, words, distinct_indices)
    ).take(vocab_ids, axis=0)
    return forward_backward(scores, model.transitions, words.offsets)[0]


def _split_words(texts: pa.Array) -> _WordSpans:
    data, offsets = flatten(pc.utf8_lower(texts))
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    char_bounds = np.append(
        np.flatnonzero(data[non_ascii_indices] >= 0xC0), len(non_ascii_indices)
    )
    is_non_ascii_letter = pc.utf8_is_alpha(
        unflatten(data[non_ascii_indices], char_bounds).cast(pa.string())
    )
    is_letter[non_ascii_indices] = np.repeat(
        is_non_ascii_letter.to_numpy(zero_copy_only=False), np.diff(char_bounds)
    )

    starts, ends = find_runs(is_letter, offsets)
    hashes = hash_spans(data, starts, ends)
    return _WordSpans(
        data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets)
    )


def _extract_features(
    model: LanguageModel, words: _WordSpans, word_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return hashed word-level and byte-level features, plus byte offsets, for the given words."""
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    hashes = words.hashes[word_indices]
    lengths = ends - starts
    windows = sliding_uint64(words.data)

    def take_first_bytes(values: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        return values & ((1 << 8 * n_bytes) - 1).view(np.uint64)

    def hash_features(features: list[np.ndarray], first_tag: int) -> np.ndarray:
        tags = (
            np.arange(first_tag, first_tag + len(features), dtype=np.uint64)[:, None]
            << 56
        )
        return (mix64(np.array(features) ^ tags) >> 64 - _FEATURE_BITS).view(np.int64)

    affix_sizes = [np.minimum(lengths, size) for size in range(1, _LONGEST_AFFIX + 1)]
    lexicon_indices = np.searchsorted(model.lexicon, hashes)
    word_features = [
        np.where(
            model.lexicon[lexicon_indices] == hashes,
            model.lexicon_tags[lexicon_indices],
            0,
        ),
        *(take_first_bytes(windows[starts], size) for size in affix_sizes),
        *(take_first_bytes(windows[ends - size], size) for size in affix_sizes),
    ]
    byte_indices = concat_ranges(starts, lengths)
    trigrams = take_first_bytes(
        windows[byte_indices], np.minimum(np.repeat(ends, lengths) - byte_indices, 3)
    )
    byte_features = [trigrams & 0xFFFF, trigrams]
    return (
        hash_features(word_features, 0),
        hash_features(byte_features, len(word_features)),
        lengths_to_offsets(lengths),
    )


def _score_features(
    model: LanguageModel,
    word_features: np.ndarray,
    byte_features: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    word_scores, byte_scores = (
        model.weights.take(x, axis=0).sum(axis=0)
        for x in (word_features, byte_features)
    )
    return word_scores + segment_sums(byte_scores, offsets, np.float64)


def _build_lexicon(
    words: _WordSpans, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word and language-set hashes, filtered by minimum document frequency per language."""
    doc_indices = owners(words.offsets)
    occurrences = pa.table(
        {"word": words.hashes, "label": labels[doc_indices], "document": doc_indices}
    )
    doc_counts = occurrences.group_by(["word", "label"]).aggregate(
        [("document", "count_distinct")]
    )
    is_frequent = pc.field("document_count_distinct") >= _LEXICON_MIN_DOCUMENTS
    entries = doc_counts.filter(is_frequent).sort_by("word")
    lexicon, first_indices = np.unique(entries["word"].to_numpy(), return_index=True)
    tags = np.add.reduceat(
        mix64(entries["label"].to_numpy().astype(np.uint64) + 1), first_indices
    )
    # Append a max-value sentinel so that searchsorted always returns a valid index.
    return np.append(lexicon, ~np.uint64(0)), np.append(tags, np.uint64(0))


def _train(model: LanguageModel, words: _WordSpans, labels: np.ndarray) -> None:
    """Train in place with AdaGrad to maximize the conditional likelihood of synthetic sequences."""
    rng = np.random.default_rng(0)
    n_words = np.diff(words.offsets)
    one_hot = np.eye(len(model.languages))
    sampling_probs = 1 / np.bincount(labels)[labels] / len(model.languages)
    parameters = [
        (model.weights, _LEARNING_RATE),
        (model.transitions, _TRANSITION_LEARNING_RATE),
    ]
    squared_gradients = [np.ones_like(param) for param, _ in parameters]

    for _ in range(_TRAINING_STEPS):
        doc_indices = rng.choice(len(labels), _SPANS_PER_STEP, p=sampling_probs)
        lengths = rng.geometric(1 / _MEAN_SPAN_WORDS, len(doc_indices)).clip(
            max=n_words[doc_indices]
        )
        starts = words.offsets[doc_indices] + rng.integers(
            n_words[doc_indices] - lengths + 1
        )
        targets = one_hot[np.repeat(labels[doc_indices], lengths)]

        word_features, byte_features, offsets = _extract_features(
            model, words, concat_ranges(starts, lengths)
        )
        scores = _score_features(model, word_features, byte_features, offsets)
        marginals, expected_transitions = forward_backward(
            scores, model.transitions, np.array([0, len(targets)])
        )

        features = np.append(word_features, byte_features)
        feature_to_word = np.append(
            np.tile(np.arange(len(targets)), len(word_features)),
            np.tile(owners(offsets), len(byte_features)),
        )
        errors = (targets - marginals)[feature_to_word].T
        gradients = [
            np.transpose(
                [np.bincount(features, error, len(model.weights)) for error in errors]
            ),
            targets[:-1].T @ targets[1:] - expected_transitions,
        ]
        for (param, learning_rate), gradient, accumulator in zip(
            parameters, gradients, squared_gradients
        ):
            accumulator += gradient**2
            param += learning_rate * gradient / np.sqrt(accumulator)
