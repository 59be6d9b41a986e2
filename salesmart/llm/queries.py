"""Run the corpus operators on the full tables in a data directory, returning one row per document.

The directory contains ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text) and
``labels`` (doc_id, quality) as ``<table>.parquet``. Large outputs are reported as SHA-256 digests,
so that two runs can be compared without storing their full output.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from salesmart.llm.bpe import BpeCodec, encode_and_decode
from salesmart.llm.decontamination import flag_contaminated
from salesmart.llm.language import fit_language_model, identify_language
from salesmart.llm.licenses import scan_licenses
from salesmart.llm.near_duplicates import group_near_duplicates
from salesmart.llm.quality import score_quality
from salesmart.llm.repeats import remove_repeats
from salesmart.llm.secret_scan import SECRET_KINDS, SECRET_PATTERNS, find_secrets

_DEFAULT_VOCABULARY = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_codec(path: str | None = None) -> BpeCodec:
    """Load a BPE codec, defaulting to the word-level vocabulary in ``$TOKENIZER_DIR``."""
    return BpeCodec(path or Path(os.environ["TOKENIZER_DIR"]) / _DEFAULT_VOCABULARY)


def held_out() -> Column:
    """Flag rows in the 25% of ids held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents sharing a 13-word n-gram with a benchmark item, allowing two substitutions."""
    return flag_contaminated(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with a Jaccard similarity of at least 0.8 on four-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir), shingle_words=4, threshold=0.8
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels outside the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").where(~held_out())
    scored = score_quality(read_table(spark, data_dir), train_labels, cutoff=0.7)
    return scored.select("doc_id", held_out(), "score", "predicted")


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = encode_and_decode(
        read_table(spark, data_dir), load_codec(vocabulary_path)
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize removals per document, keeping the first occurrence of each 100-byte substring."""
    cleaned = remove_repeats(read_table(spark, data_dir), min_bytes=100)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with pattern match counts and a digest.

    A pattern-based secret spans the full match, so an ``assign`` starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_full_match(secret: Column) -> Column:
        return struct(
            (secret["start"] - secret["lead"]).alias("start"),
            array_position(lit(list(SECRET_KINDS)), secret["kind"]).alias("rank"),
            secret["end"].alias("end"),
            secret["kind"].alias("kind"),
        )

    def format_spans(secrets: Column) -> Column:
        matches = sort_array(transform(secrets, to_full_match))
        spans = transform(
            matches, lambda m: concat_ws(":", m["kind"], m["start"], m["end"])
        )
        return array_join(spans, ",")

    return find_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the documents outside the holdout set."""
    docs = read_table(spark, data_dir)
    predictions = identify_language(docs, fit_language_model(docs.where(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licenses, notices as ``license:start:end`` and reworded notice count."""
    spans = transform(
        "notices", lambda n: concat_ws(":", n["license"], n["start"], n["end"])
    )
    reworded = F.filter("notices", lambda notice: size(notice["differences"]) > 0)
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("notices").cast("long").alias("n_notices"),
        size(reworded).cast("long").alias("n_reworded"),
        array_join(spans, ",").alias("spans"),
    )
