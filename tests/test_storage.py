from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from trefoil.sources import files, scratch
from trefoil.sources.versions import VersionedTable
from trefoil.sources.warehouse import Relation, Warehouse


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_cleans_up_only_its_own_resources(spark):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark))
    outer_df = scratch.materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope():
        scratch.materialize(spark.range(3))
        warehouse = Warehouse.temporary(spark)
        warehouse.materialize_table(outer_df, Relation("raw", "numbers"))
        assert set(checkpoint_dir.iterdir()) > paths_before
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3
    assert not spark.catalog.databaseExists(f"{warehouse.prefix}_raw")


def test_unscoped_resources_are_cleaned_up_at_exit(spark, monkeypatch):
    exit_handlers = []
    monkeypatch.setattr(
        scratch.atexit, "register", lambda *call: exit_handlers.append(call)
    )
    warehouse = Warehouse.temporary(spark)
    warehouse.materialize_table(spark.range(3), Relation("raw", "numbers"))
    for handler, *args in reversed(exit_handlers):
        handler(*args)
    assert not Path(warehouse.root).exists() and not spark.catalog.databaseExists(
        f"{warehouse.prefix}_raw"
    )


def test_with_size_stats_materializes_only_if_estimate_exceeds_broadcast_threshold(
    spark, configure
):
    counts_df = spark.range(100_000).groupBy((col("id") % 3).alias("key")).count()
    assert scratch.with_size_stats(counts_df) is counts_df
    configure({"spark.sql.autoBroadcastJoinThreshold": "10000"})
    assert scratch.with_size_stats(counts_df).inputFiles()


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(files.IncompleteDatasetError):
        table.current()
    first_version = table.publish(spark.range(3), note="first")
    with pytest.raises(Exception, match="stopped"):
        table.publish(
            spark.range(8).select(
                assert_true(col("id") < 7, "stopped").cast("long").alias("id")
            )
        )
    (tmp_path / "version=9").mkdir()
    (tmp_path / "version=9" / "_manifest.json").write_text('{"schema": ')

    assert (table.current().rows.count(), table.current().properties) == (
        3,
        {"note": "first"},
    )
    assert table.superseded() == []
    second_version = table.publish(first_version.rows.filter("id > 0"))
    assert (table.current().folder, second_version.rows.count()) == (
        f"{tmp_path}/version=10",
        2,
    )
    assert first_version.folder in table.superseded()


def test_table_is_readable_without_its_catalog_entry(spark, tmp_path):
    table = Relation("raw", "numbers")
    Warehouse(spark, f"{tmp_path}/it's here", "first_session").materialize_table(
        spark.range(3), table
    )
    reopened_warehouse = Warehouse(spark, f"{tmp_path}/it's here", "second_session")
    assert reopened_warehouse.scan_table(table).count() == 3
    with pytest.raises(files.IncompleteDatasetError):
        reopened_warehouse.scan_table(Relation("raw", "absent"))


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError):
        Warehouse.temporary(spark).scan_table(Relation("raw", "x; DROP TABLE y"))
