"""Block joins between questions and chunks, so that each task can compare them as matrices.

Individual question-chunk pairs are never expanded into rows: each comparison emits only its selected results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from trefoil.sources.scratch import materialize
from trefoil.vectors import POINT_TILE_SIZE, rebatch

MAX_TASKS = 100_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Packed vectors do not benefit from Parquet's encodings and compress poorly with its default codec.
VECTOR_WRITE_OPTIONS = {"compression": "zstd"}
# Parquet reads and writes hundreds of rows at a time, so write one row per file when each row holds a whole block.
BLOCK_WRITE_OPTIONS = {**VECTOR_WRITE_OPTIONS, "maxRecordsPerFile": "1"}

CompareFn = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class BlockSizes:
    """Approximate rows per block on each side of a comparison. The default is 30 MB of 384-dimensional vectors."""

    questions: int = 20_000
    chunks: int = 20_000


DEFAULT_SIZES = BlockSizes()


def compare_blocks(
    questions: DataFrame,
    chunks: DataFrame,
    compare: CompareFn,
    schema: StructType | str,
    sizes: BlockSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Call `compare(questions, chunks)` on non-empty blocks, covering each pair within a `zone` exactly once.

    If the questions fit in one block, they are broadcast to avoid shuffling the chunks, and a block
    may span several zones. Otherwise, both sides are shuffled and cogrouped within each zone.
    """
    if questions.limit(sizes.questions + 1).count() > sizes.questions:
        return _compare_on_grid(questions, chunks, compare, schema, sizes)

    question_block = questions.toArrow().combine_chunks()
    broadcast_questions = questions.sparkSession.sparkContext.broadcast(question_block)
    # Each comparison emits rows per question, so large chunk blocks only pay off when there are many questions.
    chunk_block_size = min(max(len(question_block), POINT_TILE_SIZE), sizes.chunks)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk_block in _rebatch(batches, chunk_block_size):
            yield from compare(broadcast_questions.value, chunk_block).to_batches()

    return chunks.filter(
        col("zone").isin(question_block["zone"].unique().to_pylist())
    ).mapInArrow(compare_partition, schema)


def cross_join_blocks(
    questions: DataFrame,
    blocks: DataFrame,
    compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    sizes: BlockSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Cross join question blocks with `blocks`, apply `compare` and materialize the result.

    `blocks` should be written with `BLOCK_WRITE_OPTIONS`. Each row passed to `compare` has the columns of `blocks`,
    a `questions` array and its `block_no`. Tasks read both sides from files, so the questions are shuffled once
    and `blocks` is never shuffled, regardless of the number of block pairs.
    """
    num_blocks = max(math.ceil(2 * questions.count() / sizes.questions), 1)
    bucketed = questions.withColumn(
        "block_no", pmod(xxhash64("question_id"), lit(num_blocks))
    )
    question_array = sort_array(collect_list(struct(*questions.columns))).alias(
        "questions"
    )
    question_blocks = materialize(
        bucketed.repartition(num_blocks, "block_no")
        .groupBy("block_no")
        .agg(question_array),
        **BLOCK_WRITE_OPTIONS,
    )
    results = blocks.crossJoin(question_blocks.hint("shuffle_replicate_nl")).mapInArrow(
        compare, schema
    )

    # These rows are large, so limit the Arrow batch size to send them to Python one at a time.
    conf = results.sparkSession.conf
    previous_batch_bytes = conf.get(BATCH_BYTES_SETTING, None)
    conf.set(BATCH_BYTES_SETTING, "1m")
    try:
        return materialize(results)
    finally:
        if previous_batch_bytes is None:
            conf.unset(BATCH_BYTES_SETTING)
        else:
            conf.set(BATCH_BYTES_SETTING, previous_batch_bytes)


def _rebatch(batches: Iterator[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    """Combine or split record batches into tables of at most `max_rows` rows."""
    for table in rebatch(batches, max_rows):
        yield from (
            table.slice(start, max_rows) for start in range(0, len(table), max_rows)
        )


def _compare_on_grid(
    questions: DataFrame,
    chunks: DataFrame,
    compare: CompareFn,
    schema: StructType | str,
    sizes: BlockSizes,
) -> DataFrame:
    """Partition each zone into a grid of question blocks (rows) by chunk blocks (columns) and compare each tile."""
    grid_rows = questions.groupBy("zone").agg(
        ceil(count("*") / sizes.questions).alias("rows")
    )
    grid_columns = chunks.groupBy("zone").agg(
        ceil(count("*") / sizes.chunks).alias("columns")
    )
    grid_shapes = materialize(grid_rows.join(grid_columns, "zone"))
    tile_keys = ("zone", "row", "column")
    # This stage is CPU-bound, so derive the partition count from the tile count instead of letting AQE coalesce by size.
    num_partitions = 2 * (
        grid_shapes.agg(F.sum(col("rows") * col("columns"))).first()[0] or 1
    )

    def group_by_tile(
        df: DataFrame, id_column: str, hash_axis: str, replication_axis: str
    ) -> GroupedData:
        replicated = df.join(grid_shapes, "zone").select(
            *df.columns,
            pmod(xxhash64(id_column), f"{hash_axis}s").alias(hash_axis),
            explode(sequence(lit(0), col(f"{replication_axis}s") - 1)).alias(
                replication_axis
            ),
        )
        return replicated.repartition(
            min(num_partitions, MAX_TASKS), *tile_keys
        ).groupBy(*tile_keys)

    def compare_tile(question_block: pa.Table, chunk_block: pa.Table) -> pa.Table:
        if not question_block.num_rows or not chunk_block.num_rows:
            return pa.table({})
        return compare(question_block, chunk_block)

    grouped_questions = group_by_tile(questions, "question_id", "row", "column")
    grouped_chunks = group_by_tile(chunks, "chunk_id", "column", "row")
    return grouped_questions.cogroup(grouped_chunks).applyInArrow(compare_tile, schema)
