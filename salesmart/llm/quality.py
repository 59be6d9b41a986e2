"""Rank documents by quality with a Bradley-Terry model and apply a quantile threshold.

Each document has a ``strength``, and the difference between two strengths is the log-odds that one
document is preferred to the other. Strength is a sum of piecewise-linear functions of text
statistics, fitted by logistic loss on the feature differences of preference pairs. Pairs determine
only relative strength, so the decision threshold is set at a quantile of the whole corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, exp, expr

from salesmart.functions.columns import ColumnOrName, row_count
from salesmart.llm.arrays import (
    between,
    flatten,
    hash_spans,
    is_whitespace,
    find_runs,
    build_shingle_sets,
    segment_sums,
)
from salesmart.llm.frames import balanced_sample, map_texts, checkpoint_frame
from salesmart.operators.joins import skew_join

_KNOT_QUANTILES = np.linspace(0, 1, 7)
_RIDGE_PENALTY = 1e-4
_NEWTON_STEPS = 25
_PAIRS_PER_EXAMPLE = 2
_MIN_PAIRS = 5_000
# Strengths are bounded, so this bin width keeps their histogram small for any corpus.
_STRENGTH_STEP = 1 / 256


@dataclass(frozen=True)
class Ranker:
    """Additive model that stores each feature's knots and its strength contribution at each."""

    curves: tuple[tuple[np.ndarray, np.ndarray], ...] = ()

    def strength(self, statistics: ColumnOrName) -> Column:
        """Compute each document's strength from its :func:`text_statistics`."""

        def compute_strengths(rows: pa.Array) -> pa.Array:
            contributions = (
                np.interp(x, *curve)
                for x, curve in zip(_to_matrix(rows).T, self.curves)
            )
            return pa.array(sum(contributions, np.zeros(len(rows))))

        return arrow_udf(compute_strengths, "double")(statistics)


def text_statistics(text: ColumnOrName = "text") -> Column:
    """Compute language-agnostic length, character, word and repetition features of a full text."""
    return map_texts(_compute_statistics, "array<float>", text)


def fit_ranker(preferred: np.ndarray, rejected: np.ndarray) -> Ranker:
    """Fit a ranker by Newton's method to preference pairs, given as two feature matrices."""
    knots = [
        np.unique(np.quantile(x, _KNOT_QUANTILES))
        for x in np.vstack([preferred, rejected]).T
    ]

    def expand_ramp_basis(features: np.ndarray) -> np.ndarray:
        ramps = (
            (x[:, None] - k[:-1]) / np.diff(k)
            for x, k in zip(features.T, knots, strict=True)
        )
        return np.hstack(list(ramps)).clip(0, 1).astype(np.float32)

    differences = expand_ramp_basis(preferred) - expand_ramp_basis(rejected)
    weights = np.zeros(differences.shape[1], np.float32)
    for _ in range(_NEWTON_STEPS):
        error_probs = _logistic(-(differences @ weights))
        gradient = _RIDGE_PENALTY * weights - differences.T @ error_probs / len(
            error_probs
        )
        hessian = (
            (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / len(error_probs)
        )
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights -= step
        if np.abs(step).max(initial=0) < 1e-4:
            break

    feature_weights = np.split(
        weights.astype(float), np.cumsum([len(k) - 1 for k in knots])[:-1]
    )
    return Ranker(
        tuple((k, np.r_[0, np.cumsum(w)]) for k, w in zip(knots, feature_weights))
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    cutoff: float = 0.7,
    drop_share: float | None = None,
    max_examples: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` (0 to 1) and ``predicted`` (0 or 1) per document.

    ``labels`` has columns ``doc_id`` and ``quality``. Label 1 is preferred to label 0, and the
    ranker is fitted to pairs from a sample of at most ``max_examples`` labelled documents. The
    threshold is the ``drop_share`` quantile of all document strengths; by default that fraction is
    estimated from all labels. The score is the sigmoid of the strength, shifted so that the
    threshold maps to ``cutoff``, and ``predicted`` is 1 when the score is at least ``cutoff``.

    Scores depend only on the text, so identical texts always get the same score and prediction.
    Null text is scored as an empty string, and duplicate rows are preserved. Null, conflicting and
    unmatched labels are ignored. Unless both classes are present, no preference pairs exist and
    every document scores ``cutoff``.
    """
    features = checkpoint_frame(
        docs.select("doc_id", text_statistics().alias("statistics"))
    )
    labels_by_doc = labels.where(col("quality").isin(0, 1)).groupBy("doc_id")
    resolved_labels = labels_by_doc.agg(
        expr("if(min(quality) = max(quality), min(quality), NULL) AS label")
    )
    labelled = skew_join(features, resolved_labels, "doc_id", "left")

    ranker = _fit_to_labels(balanced_sample(labelled, "label", max_examples))
    strength = ranker.strength("statistics").alias("strength")
    threshold = (
        _compute_threshold(labelled.select(strength, "label"), drop_share)
        if ranker.curves
        else 0.0
    )

    score = cutoff / (cutoff + (1 - cutoff) * exp(threshold - col("strength")))
    scored = features.select("doc_id", strength).withColumn("score", score)
    return scored.withColumn("predicted", (col("score") >= cutoff).cast("int"))


def _fit_to_labels(examples: pa.Table) -> Ranker:
    """Fit a ranker to a linear, rather than quadratic, number of random positive-negative pairs."""
    is_positive = examples["label"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        return Ranker()
    features = _to_matrix(examples["statistics"].combine_chunks())
    n_pairs = max(_MIN_PAIRS, _PAIRS_PER_EXAMPLE * len(features))
    rng = np.random.default_rng(0)
    return fit_ranker(
        *(rng.choice(features[mask], n_pairs) for mask in (is_positive, ~is_positive))
    )


def _compute_threshold(strengths: DataFrame, drop_share: float | None) -> float:
    """Compute the ``strength`` quantile over all rows, midway between the adjacent strengths."""
    strength_bin = (F.round(col("strength") / _STRENGTH_STEP) * _STRENGTH_STEP).alias(
        "level"
    )
    histogram = strengths.groupBy(strength_bin).agg(
        row_count(), count("label"), expr("count_if(label = 0)")
    )
    bins, doc_counts, label_counts, negative_counts = np.array(
        sorted(histogram.collect())
    ).T
    bin_edges = np.r_[bins[0] - 1, (bins[1:] + bins[:-1]) / 2, bins[-1] + 1]

    def weighted_quantile(weights: np.ndarray, fraction: float) -> float:
        errors = np.abs(np.r_[0, np.cumsum(weights)] - fraction * weights.sum())
        nearest = bin_edges[errors == errors.min()]
        return float(nearest[0] + nearest[-1]) / 2

    if drop_share is None:
        # Use the expected fraction of documents ranked below one at the class boundary.
        class_boundary = weighted_quantile(
            label_counts, negative_counts.sum() / label_counts.sum()
        )
        drop_share = np.average(_logistic(class_boundary - bins), weights=doc_counts)
    return weighted_quantile(doc_counts, drop_share)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = flatten(texts)
    is_space = is_whitespace(data)
    is_upper = between(data, "A", "Z")
    is_digit = between(data, "0", "9")
    is_punct = (data == ord(".")) | (data == ord(","))
    is_symbol = ~(
        is_space
        | is_upper
        | is_digit
        | is_punct
        | between(data, "a", "z")
        | (data >= 0x80)
    )
    is_newline = data == ord("\n")

    starts, ends = find_runs(~is_space, offsets)
    word_hashes = hash_spans(data, starts, ends)
    word_offsets = np.searchsorted(starts, offsets)
    line_starts, line_ends = find_runs(~is_newline, offsets)
    line_hashes = hash_spans(data, line_starts, line_ends)

    def match_ratio(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        n_matches = np.diff(np.searchsorted(np.flatnonzero(mask), bounds))
        return n_matches / np.maximum(np.diff(bounds), 1)

    def distinct_ngram_ratio(
        hashes: np.ndarray, bounds: np.ndarray, size: int
    ) -> np.ndarray:
        n_distinct = np.diff(build_shingle_sets(hashes, bounds, size)[1])
        return n_distinct / np.maximum(np.diff(bounds) - size + 1, 1)

    n_words = np.diff(word_offsets)
    lengths = ends - starts
    columns = [
        np.log1p(n_words),
        np.log1p(segment_sums(lengths, word_offsets) / np.maximum(n_words, 1)),
        *(
            match_ratio(mask, offsets)
            for mask in (is_upper, is_digit, is_punct, is_symbol, is_newline)
        ),
        *(
            match_ratio(mask, word_offsets)
            for mask in (lengths <= 3, lengths > 20, is_symbol[ends - 1])
        ),
        *(distinct_ngram_ratio(word_hashes, word_offsets, size) for size in (1, 3)),
        distinct_ngram_ratio(line_hashes, np.searchsorted(line_starts, offsets), 1),
    ]
    values = np.column_stack(columns).astype(np.float32).ravel()
    return pa.FixedSizeListArray.from_arrays(values, len(columns)).cast(
        pa.list_(pa.float32())
    )


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1).astype(float)


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
