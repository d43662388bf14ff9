import time

from trefoil.sources.scratch import (
    SHUFFLE_CLEANUP_SETTING,
    materialize,
    releasing_shuffles,
)


def list_shuffle_files(spark):
    block_files = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .getAllFiles()
    )
    return {
        path
        for path in block_files.mkString("\n").splitlines()
        if "/shuffle_" in path and path.endswith(".data")
    }


def test_releasing_shuffles_removes_new_shuffle_files_and_restores_config(
    spark, configure
):
    configure({SHUFFLE_CLEANUP_SETTING: "false"})
    retained_df = spark.range(1000).repartition(4)
    retained_df.collect()
    files_before = list_shuffle_files(spark)
    assert files_before

    with releasing_shuffles(spark):
        materialized_df = materialize(spark.range(1000).repartition(4))
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before
    assert materialized_df.count() == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
