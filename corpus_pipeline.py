"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is
written to the shared checkpoint directory and read back, so an executor failure recomputes at
most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from salesmart.llm.bpe import encode_and_decode
from salesmart.llm.decontamination import drop_contaminated
from salesmart.llm.frames import checkpoint_frame
from salesmart.llm.language import fit_language_model, filter_by_language_score
from salesmart.llm.near_duplicates import drop_near_duplicates
from salesmart.llm.queries import load_codec, read_table
from salesmart.llm.secret_scan import redact_secrets


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no language covering 40% of words.

    The language model is fitted on rows with a non-null ``lang``. Rows that pass the filter are
    returned unchanged, including duplicates.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 similarity on five-word shingles, keeping each cluster's smallest id.

    Rows with the same id are reduced to one. Rows with a null id or no words are not clustered.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose own text overlaps a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``, keeping every row. Null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed ``token_ids``, token count and SHA-256 of the decoded text.

    Null and empty texts produce no tokens.
    """
    encoded_df = encode_and_decode(docs, load_codec())
    decoded_hash = sha2("decoded", 256).alias("decoded_sha256")
    return encoded_df.select("doc_id", "n_tokens", "token_ids", decoded_hash)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_frame(stage(spark, docs, sf_dir))
    return docs
