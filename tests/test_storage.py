"""Test warehouse tables, batch tables, scratch space and session settings."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from salesmart.session import (
    DEFAULT_SETTINGS,
    build_session,
    run_concurrently,
    session_settings,
)
from salesmart.sources import files, tables
from salesmart.sources.batch_tables import BUCKET_ROWS, BatchLog, KeyedLog, KeyedTable
from salesmart.sources.scratch import materialize, scratch_scope, shared_folder
from salesmart.sources.warehouse import MissingTableError, TableWriteError, Warehouse
from tests.support import assert_same_rows, rows_of, shuffled_bytes


def make_frame(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, n int")


def stored_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_write_overwrites_table_and_catalog_entry(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's a folder"), prefix="replaced_")
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        warehouse.write(
            "layer.things", make_frame(spark, ("a", 1), ("b", 2)), partition_by=["n"]
        )
        warehouse.write("layer.things", make_frame(spark, ("c", 2)), partition_by=["n"])

    assert rows_of(warehouse.read("layer.things")) == [("c", 2)]
    assert rows_of(spark.table("replaced_layer.things")) == [("c", 2)]


def test_table_is_missing_after_failed_initial_write(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    failing_df = spark.range(9).selectExpr("if(id < 8, id, raise_error('broken')) n")
    with pytest.raises(Exception, match="broken"):
        warehouse.write("layer.things", failing_df)
    with pytest.raises(
        MissingTableError, match="layer.things, layer.other.*salesmart refresh"
    ):
        warehouse.require("layer.things", "layer.other")


def test_failed_overwrite_preserves_previous_version_for_all_readers(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), prefix="atomic_")
    original_df = warehouse.write("layer.things", spark.range(2))
    failing_df = spark.range(9).selectExpr("if(id < 8, id, raise_error('broken')) id")
    with pytest.raises(TableWriteError, match="layer.things"):
        warehouse.write("layer.things", failing_df)
    parquet_df = spark.read.parquet(warehouse.version("layer.things").folder)
    for df in (
        warehouse.read("layer.things"),
        spark.table("atomic_layer.things"),
        parquet_df,
    ):
        assert_same_rows(rows_of(df), [(0,), (1,)])
    assert tables.superseded(spark, warehouse.path("layer.things")) == []

    warehouse.write("layer.things", spark.range(7, 8))
    assert rows_of(spark.table("atomic_layer.things")) == [(7,)]
    assert original_df.count() == 2
    assert len(tables.superseded(spark, warehouse.path("layer.things"))) == 1


def test_write_is_skipped_only_when_current_version_has_same_run_id(spark, tmp_path):
    def write(run_id, n):
        warehouse = Warehouse(spark, str(tmp_path), run_id=run_id)
        return warehouse.write("layer.things", make_frame(spark, ("a", n))).first().n

    assert [write("monday", 1), write("monday", 2), write("tuesday", 3)] == [1, 1, 3]
    assert [write(None, 4), write(None, 5), write("monday", 6)] == [4, 5, 6]


def test_write_does_not_overwrite_managed_table_with_same_name(spark, tmp_path):
    spark.sql("CREATE DATABASE foreign_layer")
    make_frame(spark, ("theirs", 1)).write.saveAsTable("foreign_layer.things")
    with pytest.raises(ValueError, match="foreign_layer.things"):
        Warehouse(spark, str(tmp_path)).write("foreign_layer.things", make_frame(spark))
    assert rows_of(spark.table("foreign_layer.things")) == [("theirs", 1)]


def test_batch_log_is_idempotent_and_ignores_uncommitted_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    log.append(0, make_frame(spark, ("a", 1)))
    log.append(0, make_frame(spark, ("repeat", 2)))
    make_frame(spark, ("unfinished", 3)).write.parquet(log.folder(1))
    assert rows_of(log.read()) == [("a", 1)]

    log.append(1, make_frame(spark, ("b", 4)))
    assert_same_rows(rows_of(log.read()), [("a", 1), ("b", 4)])
    assert rows_of(log.read([0])) == [("a", 1)]
    with pytest.raises(MissingTableError, match="before number 3"):
        log.append(3, make_frame(spark))


@pytest.mark.parametrize("snapshot_every", [2, 32])
def test_keyed_table_upserts_and_deletes_match_in_memory_model(
    spark, tmp_path, snapshot_every
):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every)
    expected = [("a", 0), ("a", 0), ("b", 0), (None, 0), ("kept", 0)]
    table.load(make_frame(spark, *expected))
    table.load(make_frame(spark, ("second load", 0)))

    batches = [
        ([("a", 1), ("new", 1), ("new", 2)], ["b"]),
        ([(None, 3), ("b", 3)], ["b", "never there"]),
        ([], [None, "new"]),
        ([("new", 4)], []),
    ]
    for batch_id, (rows, deleted_keys) in enumerate(batches):
        assert table.next_batch_id() == batch_id
        deletes_df = make_frame(spark, *((key, 0) for key in deleted_keys))
        for _ in range(2):
            table.replace(batch_id, make_frame(spark, *rows), deletes_df)
        assert_same_rows(rows_of(table.before(batch_id)), expected)
        expected = [
            row for row in expected if row[0] not in {*deleted_keys, *dict(rows)}
        ] + rows
        assert_same_rows(rows_of(table.read()), expected)

    superseded = [
        str(Path(folder).relative_to(tmp_path))[:15] for folder in table.superseded()
    ]
    pre_snapshot_prefixes = ["buckets/version", "changes/batch=0", "changes/batch=1"]
    assert superseded == (pre_snapshot_prefixes if snapshot_every == 2 else [])
    commit_markers = map(str, tmp_path.rglob(tables.COMMIT_MARKER))
    required_files = [
        *table.before(3).inputFiles(),
        *table.read().inputFiles(),
        *commit_markers,
    ]
    assert not any(
        folder in file for folder in table.superseded() for file in required_files
    )


@pytest.mark.parametrize("kind", [KeyedLog, KeyedTable])
def test_key_lookup_scan_size_stays_bounded_as_history_grows(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path), ["id"], snapshot_every=4)
    scan_sizes = []
    with session_settings(spark, {BUCKET_ROWS: "150"}):
        for batch_id in range(36):
            table.append(
                batch_id, spark.range(100 * batch_id, 100 * batch_id + 100, 1, 1)
            )
            if batch_id % 4 == 2:
                keys_df = spark.range(1, 100 * batch_id + 2, 100 * batch_id, 1)
                matched_df = table.before(batch_id + 1, keys_of=keys_df)
                assert_same_rows(rows_of(matched_df), rows_of(keys_df))
                paths = [urlparse(file).path for file in matched_df.inputFiles()]
                scan_sizes.append(
                    (len(paths), sum(pq.read_metadata(path).num_rows for path in paths))
                )

    # At most three uncompacted batches, plus one bucket for each of the two lookup keys.
    # A bucket can grow to about twice its target size.
    assert all(
        n_files <= 5 and n_rows <= 3 * 100 + 2 * 330 for n_files, n_rows in scan_sizes
    )
    assert table.read().count() == 3600


def test_compaction_rewrites_only_changed_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], snapshot_every=1)
    with session_settings(spark, {BUCKET_ROWS: "100"}):
        table.load(spark.range(1000))
        initial_files = set(table.read().inputFiles())
        table.replace(0, spark.range(0), clear=spark.range(1))
    assert (
        len(initial_files) == 10
        and len(initial_files & set(table.read().inputFiles())) == 9
    )
    assert table.read().count() == 999


def test_read_shuffles_only_potentially_changed_rows(spark, tmp_path, as_if_large):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.load(
        spark.range(20_000).selectExpr("md5(string(nullif(id, 0))) AS key", "0 AS n")
    )
    table.replace(
        0, spark.range(100).selectExpr("md5(string(nullif(id, 0))) AS key", "1 AS n")
    )
    counts_df = table.read().groupBy("n").count()
    assert shuffled_bytes(spark, counts_df.collect) < 20_000 * 32 / 10
    assert_same_rows(rows_of(counts_df), [(0, 19_900), (1, 100)])


def test_compression_defaults_to_zstd_unless_set_in_session(spark):
    def write_and_get_codec():
        (file,) = (
            Warehouse.at(spark).write("mart.one", spark.range(0, 1, 1, 1)).inputFiles()
        )
        return pq.read_metadata(urlparse(file).path).row_group(0).column(0).compression

    assert write_and_get_codec() == "ZSTD"
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert write_and_get_codec() == "SNAPPY"


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_file = stored_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        (inner_file,) = run_concurrently(
            spark, [lambda: stored_file(materialize(spark.range(3)))]
        )
        assert inner_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_file.exists() and not inner_file.exists()


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_write_text_overwrites_entire_file(spark, tmp_path):
    path = str(tmp_path / "new folder" / "note.json")
    for text in ("a longer first text", "Zé 🙂"):
        files.write_text(spark, path, text)
        assert (
            files.read_text(spark, path)
            == Path(path).read_text(encoding="utf-8")
            == text
        )


def test_build_session_preserves_advisory_partition_size_override(spark):
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    assert spark.conf.get(config_key) == DEFAULT_SETTINGS[config_key]
    with session_settings(spark, {config_key: "128m"}):
        assert build_session().conf.get(config_key) == "128m"
