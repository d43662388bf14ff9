"""Streaming ingestion of CSV files as they arrive in a directory."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from trefoil.functions.numbers import mean_from_sum, sum_hundredths
from trefoil.functions.scores import scale_score
from trefoil.rules import SCORE_BOUNDS
from trefoil.schemas import RAW_RATINGS
from trefoil.sources.deliveries import ACCEPTED, REJECTED, Landing
from trefoil.sources.files import literal_path
from trefoil.sources.ratings_csv import parse_ratings_csv
from trefoil.streaming.job import StreamJob
from trefoil.streaming.sinks import BatchLog

FILES_PER_BATCH = 10_000


class CsvIngestionStream(StreamJob):
    """Loads each file in `source` exactly once into a landing table, and maintains a per-file load log.

    The stream contains only the paths of new files. Each micro-batch goes through the batch CSV parser, so every
    file is parsed against its own header and large files are read in parallel. Files must arrive atomically.
    """

    LANDING_SCHEMA = (
        "file_name string, "
        + "".join(
            f"{field.name} {field.dataType.simpleString()}, " for field in RAW_RATINGS
        )
        + "record string, status string"
    )
    LOG_SCHEMA = "file_name string, accepted_count long, rejected_count long, scored_count long, score_sum double"

    def __init__(self, spark: SparkSession, source: str, target: str) -> None:
        super().__init__(spark, target)
        self.source = source
        self.records = BatchLog(spark, f"{target}/landing", self.LANDING_SCHEMA)
        self.log = BatchLog(spark, f"{target}/load_log", self.LOG_SCHEMA)

    def new_files(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Return this job's input stream: the URI of each new file. File contents are not read."""
        reader = self.spark.readStream.format("binaryFile")
        reader = reader.schema(
            "path string, modificationTime timestamp, length long, content binary"
        )
        files_df = reader.load(
            self.source, recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        )
        return files_df.select("_metadata.file_path")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        paths = [literal_path(unquote(uri)) for (uri,) in batch_df.collect()]
        if not paths:
            return
        self.records.write(
            parse_ratings_csv(self.spark, self.source, only=paths), batch_id, "status"
        )
        score = scale_score("total_score", *SCORE_BOUNDS["total"])
        file_stats_df = (
            self.records.read([batch_id])
            .groupBy("file_name")
            .agg(
                count_if(col("status") == ACCEPTED).alias("accepted_count"),
                count_if(col("status") == REJECTED).alias("rejected_count"),
                count(score).alias("scored_count"),
                sum_hundredths(score).alias("score_sum"),
            )
        )
        self.log.write(file_stats_df, batch_id)

    def landing(self) -> Landing:
        """Return the accepted and rejected records of all files loaded so far."""
        return Landing(self.records.read().drop("batch"))

    def result(self) -> DataFrame:
        """Return the load log aggregated by file, since a file's parts may arrive in different micro-batches."""
        counts = (
            F.sum(name).alias(name)
            for name in ("accepted_count", "rejected_count", "scored_count")
        )
        avg_score = mean_from_sum(F.sum("score_sum"), F.sum("scored_count"))
        return (
            self.log.read()
            .groupBy("file_name")
            .agg(*counts, avg_score.alias("avg_score"))
        )
