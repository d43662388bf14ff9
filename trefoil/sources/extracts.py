"""Readers and writers for the library's JSON datasets: the current extract and the date-partitioned snapshots.

Both are newline-delimited UTF-8 JSON. Every record includes all keys, missing values are null, and dates
and timestamps are ISO strings in UTC. A folder is complete only once its success marker exists, and a failed
write leaves the previous data intact.

Keys make up most of each line, so a daily snapshot and the extract published from it are gzip-compressed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from trefoil.schemas import ENRICHED_RATINGS
from trefoil.sources import files

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_READ_OPTIONS = {
    "mode": "FAILFAST",
    "timeZone": "UTC",
    "allowNonNumericNumbers": "false",
}
# Gzip files are not splittable, so limit each file to about 100 MB uncompressed.
_COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "100000",
}


def publish_extract(enriched: DataFrame, folder: str) -> None:
    """Overwrite the extract, removing all previous contents of `folder`."""
    files.replace(enriched, folder, format="json", **_WRITE_OPTIONS)


def read_ratings_json(
    spark: SparkSession, folder: str, schema: StructType = ENRICHED_RATINGS
) -> DataFrame:
    """Read a completed extract. Malformed records fail the read instead of being parsed as nulls."""
    if not files.is_complete(spark, folder):
        raise files.IncompleteDatasetError(f"no finished extract at {folder}")
    return spark.read.schema(schema).options(**_READ_OPTIONS).json(folder)


def write_snapshot(rows: DataFrame, root: str, day: date) -> None:
    """Overwrite the snapshot for `day` with the rows for that `as_of_date`. Other partitions are unchanged."""
    snapshot = rows.filter(col("as_of_date") == day)
    files.replace(
        snapshot,
        _snapshot_folder(root, day),
        format="json",
        **_WRITE_OPTIONS,
        **_COMPRESSION_OPTIONS,
    )


def publish_snapshot(spark: SparkSession, root: str, day: date, folder: str) -> None:
    """Overwrite the extract with a snapshot written by `write_snapshot`, copying its lines without parsing them."""
    files.replace(
        spark.read.text(_require_complete_snapshot(spark, root, day)),
        folder,
        format="text",
        **_COMPRESSION_OPTIONS,
    )


def write_snapshots(rows: DataFrame, root: str, days: Sequence[date]) -> None:
    """Overwrite the snapshot partitions for `days` in a single job.

    Every date must have rows. `as_of_date` is stored in the partition path rather than in the records.
    """
    writer = rows.filter(col("as_of_date").isin(list(days))).write.partitionBy(
        "as_of_date"
    )
    writer.options(partitionOverwriteMode="dynamic", **_WRITE_OPTIONS).json(
        root, mode="overwrite"
    )
    for day in days:
        files.write_json_file(
            rows.sparkSession,
            f"{_snapshot_folder(root, day)}/{files.SUCCESS_MARKER}",
            {},
        )


def list_snapshot_dates(spark: SparkSession, root: str) -> list[date]:
    """Return the dates that have a completed snapshot, oldest first."""
    # After an interrupted overwrite, a date may exist only as copies outside its partition folder.
    partition_values = {*files.list_partition_values(spark, root, "as_of_date")}
    partition_values.update(
        files.list_partition_values(
            spark, f"{root}/{files.REPLACED_MARKER}", "as_of_date"
        )
    )
    days = sorted(map(date.fromisoformat, partition_values))
    return [
        day for day in days if files.is_complete(spark, _snapshot_folder(root, day))
    ]


def read_snapshots(
    spark: SparkSession,
    root: str,
    schema: StructType = ENRICHED_RATINGS,
    day: date | None = None,
) -> DataFrame:
    """Read all completed snapshots, or only the snapshot for `day` if given."""
    if day:
        folders = [_require_complete_snapshot(spark, root, day)]
    else:
        folders = [
            _snapshot_folder(root, snapshot_date)
            for snapshot_date in list_snapshot_dates(spark, root)
        ]
    if not folders:
        return spark.createDataFrame([], schema)
    snapshots = (
        spark.read.schema(schema).options(basePath=root, **_READ_OPTIONS).json(folders)
    )
    return snapshots.select(*schema.names)


def _require_complete_snapshot(spark: SparkSession, root: str, day: date) -> str:
    folder = _snapshot_folder(root, day)
    if not files.is_complete(spark, folder):
        raise files.IncompleteDatasetError(f"no finished snapshot of {day} at {root}")
    return folder


def _snapshot_folder(root: str, day: date) -> str:
    return f"{root}/as_of_date={day.isoformat()}"
