"""Tests for the five pipeline stages on sample documents, synthetic cases and edge-case rows."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from salesmart.llm.frames import checkpoint_frame
from salesmart.llm.queries import read_table
from tests.llm.support import sample_rows, tokenizer_path, with_conflicting_columns
from tests.support import rows_of, sample_data_dir

# Fake credential for testing.
SECRET = "0123456789abcdef" * 2


def synthetic_documents() -> list[dict]:
    english_text = " ".join(
        row["text"] for row in sample_rows("documents") if row["lang"] == "en"
    )

    def random_text(seed: int, word_count: int = 300) -> str:
        return " ".join(
            np.random.default_rng(seed).choice(english_text.split(), word_count)
        )

    texts = [
        *[(1000, random_text(1))] * 2,
        (1001, random_text(1) + " and a little more"),
        (1002, f"{random_text(2)} {sample_rows('benchmark')[0]['text']}"),
        (1003, f'{random_text(3)} token = "{SECRET}"'),
        *[(1004, None), (1005, ""), (1006, "12 34")],
        (1007, random_text(4, 60_000)),
        (None, random_text(5)),
    ]
    return [{"doc_id": doc_id, "text": text} for doc_id, text in texts]


@pytest.fixture(scope="module")
def outputs(spark):
    """Return the input DataFrame followed by each stage's output."""
    input_table = pa.Table.from_pylist(sample_rows("documents") + synthetic_documents())
    dfs = [with_conflicting_columns(spark.createDataFrame(input_table))]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(checkpoint_frame(stage(spark, dfs[-1], sample_data_dir("sf0.001"))))
    return dfs


def test_each_stage_drops_expected_rows_and_preserves_schema(outputs):
    synthetic_filter = "doc_id >= 1000 OR doc_id IS NULL"
    ids = [
        sorted(
            doc_id or 0
            for (doc_id,) in rows_of(df.where(synthetic_filter).select("doc_id"))
        )
        for df in outputs
    ]
    assert ids[1] == [0, 1000, 1000, 1001, 1002, 1003, 1007]
    assert ids[2] == [0, 1000, 1002, 1003, 1007]
    assert ids[3] == ids[4] == ids[5] == [0, 1000, 1003, 1007]
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])
    assert outputs[1].where("doc_id < 1000").count() >= 198


def test_token_ids_match_redacted_text(outputs):
    redacted = {row.doc_id: row for row in outputs[4].collect()}
    assert redacted[1003].text.endswith('token = "[SECRET]"')
    assert all(row.n_chars == len(row.text) for row in redacted.values())

    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    for row in outputs[5].collect():
        ids = reference_tokenizer.encode(
            redacted[row.doc_id].text, add_special_tokens=False
        ).ids
        assert np.frombuffer(
            row.token_ids, "<u4"
        ).tolist() == ids and row.n_tokens == len(ids)


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    for name in ("documents", "benchmark"):
        empty_table = (
            read_table(spark, sample_data_dir("sf0.001"), name).limit(0).toArrow()
        )
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "n_tokens", "token_ids", "decoded_sha256"]
    assert rows_of(result_df) == []
