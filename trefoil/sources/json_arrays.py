"""Parallel reader for files that each contain one JSON array of objects, as exported by single-machine tools.

Spark's JSON source reads such a file in a single task and ignores content after the array. Since a JSON string
cannot span lines, a task only needs the bracket nesting depth at the start of its split. The first pass computes
that depth. The second extracts the objects and reduces the remaining text to a *skeleton* in which each object is
`{}`. A file is valid if its skeleton is a single array and all its objects parse.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, octet_length, when
from pyspark.sql.types import StructType

from trefoil.operators.relational import join_lookup, union_all
from trefoil.sources.deliveries import (
    delivered_files,
    joined_in_order,
    read_delivered_text,
)
from trefoil.sources.json_lines import with_typed_fields
from trefoil.sources.scratch import materialize
from trefoil.sources.splits import (
    SPLIT_COLUMNS,
    Split,
    cut_strings,
    split_lines,
    split_texts,
)

# A larger object is treated as an unclosed bracket, and its file is rejected.
MAX_OBJECT_BYTES = 64 * 1024**2

# Token kinds emitted for a split, in file order: the continuation of an object from an earlier split, complete
# objects, the start of an incomplete object, and the skeleton.
_HEAD, _OBJECT, _TAIL, _SKELETON = range(4)
_ESCAPE = re.compile(rb"\\.")
_ADDITIONAL_OBJECTS = re.compile(rb"(?:,\{\})++")
_SINGLE_ARRAY = r"\A\[(?:\{\}(?:,\{\})*+)?\]\z"
# Every fragment of a valid skeleton is shorter than this once repeated objects are collapsed.
_MAX_SKELETON_BYTES = 32
_DEPTH_CHANGE = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
# The parts of a multipart file are ordered by name.
_FILE_ORDER = ("path", "start")


class JsonArrayReadResult(NamedTuple):
    """The `rows` of valid files with their `file_name`, and the `file_name` of each `rejected` file."""

    rows: DataFrame
    rejected: DataFrame


def read_json_arrays(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    only: Sequence[str] | None = None,
    max_object_bytes: int = MAX_OBJECT_BYTES,
) -> JsonArrayReadResult:
    """Read one row per JSON object. A file that is not exactly one array of objects is rejected entirely.

    Reads all files in the folder unless `only` selects a subset. Keys must match schema field names exactly.
    Unquoted NaN and infinities are allowed and become null, as does any value that cannot be cast to its type.
    """
    lines_df = split_lines(read_delivered_text(spark, folder, only))
    start_depths = spark.sparkContext.broadcast(_compute_split_start_depths(lines_df))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, blocks in split_texts(batches):
            for kind, tokens in _tokenize_split(
                blocks,
                start_depths.value.get((split.path, split.start), 0),
                max_object_bytes,
            ):
                columns = [pa.repeat(value, len(tokens)) for value in (*split, kind)]
                yield pa.record_batch(
                    [*columns, tokens.view(pa.string())],
                    [*Split._fields, "kind", "text"],
                )

    def parse_objects(df: DataFrame) -> DataFrame:
        is_object = col("kind") == _OBJECT
        text = when(is_object & (octet_length("text") <= max_object_bytes), col("text"))
        typed_df = with_typed_fields(df, text, schema, infinities=True)
        return materialize(typed_df.withColumn("text", when(~is_object, col("text"))))

    tokens_df = parse_objects(
        lines_df.mapInArrow(
            tokenize_batches, f"{SPLIT_COLUMNS}, kind long, text string"
        )
    )
    reassembled_df = parse_objects(_reassemble_objects(tokens_df, max_object_bytes))
    objects_df = union_all(
        tokens_df.filter(col("kind") == _OBJECT).drop(*_FILE_ORDER), reassembled_df
    )
    skeletons_df = tokens_df.filter(col("kind") == _SKELETON).groupBy("file_name")
    skeletons_df = skeletons_df.agg(
        joined_in_order("text", *_FILE_ORDER, separator="").alias("text")
    )
    # Anti-joining from the file listing also rejects empty files, which have no skeleton.
    arrays_df = skeletons_df.filter(col("text").rlike(_SINGLE_ARRAY))
    invalid_dfs = (
        delivered_files(spark, folder, only).join(arrays_df, "file_name", "anti"),
        objects_df.filter("NOT is_object"),
    )
    rejected_df = union_all(*(df.select("file_name") for df in invalid_dfs))
    rejected_df = materialize(rejected_df.distinct())
    return JsonArrayReadResult(
        join_lookup(objects_df, rejected_df, ["file_name"], "anti").select(
            "file_name", "fields.*"
        ),
        rejected_df,
    )


def _compute_split_start_depths(lines_df: DataFrame) -> dict[tuple[str, int], int]:
    """Return the nesting depth at the start of each split, keyed by (path, start). Zero depths are omitted."""

    def sum_depth_changes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split, blocks in split_texts(batches):
            depth_change = sum(int(_find_brackets(data)[1].sum()) for data in blocks)
            yield pa.RecordBatch.from_pylist(
                [{**split._asdict(), "opened": depth_change}]
            )

    depth = F.sum("opened").over(
        Window.partitionBy("file_name").orderBy(*_FILE_ORDER)
    ) - col("opened")
    splits_df = lines_df.mapInArrow(
        sum_depth_changes, f"{SPLIT_COLUMNS}, opened long"
    ).select(*_FILE_ORDER, depth.alias("depth"))
    return {
        (path, start): depth
        for path, start, depth in splits_df.filter("depth != 0").collect()
    }


def _find_brackets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and depth change of each bracket outside a string literal."""
    data = np.frombuffer(_ESCAPE.sub(b"  ", data.tobytes()), np.uint8)
    offsets = np.flatnonzero(_DEPTH_CHANGE[data])
    offsets = offsets[
        np.searchsorted(np.flatnonzero(data == ord('"')), offsets) % 2 == 0
    ]
    return offsets, _DEPTH_CHANGE[data[offsets]]


def _tokenize_split(
    blocks: Iterator[np.ndarray], depth: int, max_object_bytes: int
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (kind, tokens) for a split, buffering only enough of an incomplete object to detect that it is oversized."""
    kind = _HEAD if depth > 1 else _TAIL
    buffer = b""
    skeleton = b""
    for data in blocks:
        offsets, depth_changes = _find_brackets(data)
        depths = depth + np.append(0, np.cumsum(depth_changes))
        in_object = depths > 1
        boundaries = np.flatnonzero(np.diff(in_object))
        is_object_start = in_object[boundaries + 1]

        # Segments alternate between objects and the text separating them.
        is_object_segment = (np.arange(len(boundaries) + 1) % 2 == 1) != in_object[0]
        skeleton_bytes = data[
            np.repeat(
                ~is_object_segment,
                np.diff(
                    offsets[boundaries] + is_object_start, prepend=0, append=len(data)
                ),
            )
        ]
        skeleton += skeleton_bytes.tobytes().translate(None, b" \t\r\n")
        skeleton = _ADDITIONAL_OBJECTS.sub(b",{}", skeleton)[:_MAX_SKELETON_BYTES]

        tokens = cut_strings(
            data,
            np.concatenate([[0], offsets[boundaries] + ~is_object_start, [len(data)]]),
        ).filter(is_object_segment)
        tokens = tokens.view(pa.binary())
        depth = depths[-1]
        if in_object[0]:
            buffer = (buffer + tokens[0].as_py())[: max_object_bytes + 1]
            tokens = tokens[1:]
            if len(boundaries):
                yield _HEAD if kind == _HEAD else _OBJECT, pa.array([buffer])
                kind, buffer = _TAIL, b""
        if in_object[-1] and len(tokens):
            buffer, tokens = tokens[-1].as_py(), tokens[:-1]
        yield _OBJECT, tokens
    if buffer:
        yield kind, pa.array([buffer])
    yield _SKELETON, pa.array([skeleton])


def _reassemble_objects(tokens_df: DataFrame, max_object_bytes: int) -> DataFrame:
    """Concatenate the fragments of objects that span multiple splits."""
    file_window = Window.partitionBy("file_name").orderBy(*_FILE_ORDER, "kind")
    token_bytes = octet_length("text")
    preceding_bytes = (
        F.sum(token_bytes).over(
            Window.partitionBy("file_name", "number").orderBy(*_FILE_ORDER)
        )
        - token_bytes
    )
    return (
        tokens_df.filter(col("kind").isin(_HEAD, _TAIL))
        .withColumn("number", count_if(col("kind") == _TAIL).over(file_window))
        .withColumn("text", when(preceding_bytes <= max_object_bytes, col("text")))
        .groupBy("file_name", "number")
        .agg(
            lit(_OBJECT).alias("kind"),
            joined_in_order("text", *_FILE_ORDER, separator="").alias("text"),
        )
        .drop("number")
    )
