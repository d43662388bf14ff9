"""Read and write a tokenized corpus as flat binary shards that a trainer can memory-map.

| File | Content |
|---|---|
| `shard-N.tokens` | The shard's concatenated token ids, little-endian: uint16 if all ids fit, otherwise uint32 |
| `shard-N.offsets` | Each document's start offset in that file plus the final end offset, in tokens, as uint64 |
| `shard-N.arrow` | The `doc_id` of each document, as an Arrow file |
| `manifest` | Parquet, written last: each shard's counts, and its first document and token as their prefix sums |
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from trefoil.llm import store
from trefoil.llm.token_encoder import BlockEncoder
from trefoil.llm.words import from_flat_bytes, iter_text_blocks
from trefoil.sources import files

# Larger than the usual block size, because each block's lookup scans the encoder's entire word cache.
BLOCK_BYTES = 4 << 20

_DOCUMENT_IDS_SCHEMA = pa.schema({"doc_id": pa.int64()})
_MANIFEST_SCHEMA = "shard long, token_bytes long, n_documents long, n_tokens long"


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    shards: int | None = None,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize `documents` (`doc_id`, `text`) into a new shared `folder`, sorted by id, and return the manifest.

    Each text is encoded in full and followed by `eos_id`. `tokenizer_file` is a `tokenizers` definition, read on
    the driver. If `shards` is omitted, Spark's partition sizing determines the shard count. Task retries are
    idempotent: they rewrite the same files.

    A null or empty text produces only `eos_id`. Null ids sort last. Rows with duplicate ids are all written,
    ordered by a hash of their text. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = source.read()
    if not 0 <= eos_id < 2**32:
        raise ValueError("end_id must be an unsigned 32-bit number")
    folder = store.create_folder(spark, folder)
    # Workers reuse a broadcast value across tasks, which also preserves the encoder and its word cache.
    worker_state = spark.sparkContext.broadcast({"definition": definition})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_text_blocks(batches, BLOCK_BYTES)
        if (first_block := next(blocks, None)) is not None:
            if "encoder" not in worker_state.value:
                os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
                worker_state.value["encoder"] = BlockEncoder(
                    worker_state.value["definition"], specials_as_text
                )
            shard_id = TaskContext.get().partitionId()
            yield _write_shard(
                folder,
                shard_id,
                chain([first_block], blocks),
                worker_state.value["encoder"],
                eos_id,
            )

    sort_keys = [asc_nulls_last("doc_id"), col("tie")]
    texts = documents.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
    )
    partitioned = (
        texts.repartitionByRange(shards, *sort_keys)
        if shards
        else texts.repartitionByRange(*sort_keys)
    )
    shard_stats = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )

    cumulative_window = Window.orderBy("shard")
    offset_columns = {
        f"first_{unit}": F.sum(f"n_{unit}s").over(cumulative_window) - col(f"n_{unit}s")
        for unit in ("document", "token")
    }
    shard_stats.withColumns(offset_columns).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a fully written corpus, with one row per shard."""
    if not files.is_complete(spark, f"{folder}/manifest"):
        raise files.IncompleteDatasetError(f"no finished token shards at {folder}")
    return spark.read.parquet(files.literal_path(f"{folder}/manifest"))


def read_token_shards(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read every stored document as `doc_id`, `start` (its global token offset), `n_tokens` and `token_ids`.

    `token_ids` is an array by default. With `packed`, it is binary (little-endian uint32 ids), which is far cheaper.
    """
    manifest = read_manifest(spark, folder)
    folder = store.resolve_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(folder, shard, packed)

    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<long>'}"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _shard_path_prefix(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id:07}"


def _write_shard(
    folder: str,
    shard_id: int,
    blocks: Iterator[pa.RecordBatch],
    encoder: BlockEncoder,
    eos_id: int,
) -> pa.RecordBatch:
    path_prefix = _shard_path_prefix(folder, shard_id)
    token_bytes = 2 if max(encoder.id_limit - 1, eos_id) < 2**16 else 4
    n_documents = n_tokens = 0
    with (
        store.writing(f"{path_prefix}.tokens") as tokens_file,
        store.writing(f"{path_prefix}.offsets") as offsets_file,
        store.writing(f"{path_prefix}.arrow") as doc_id_file,
        pa.ipc.new_file(doc_id_file, _DOCUMENT_IDS_SCHEMA) as doc_id_writer,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for block in blocks:
            token_ids, offsets = encoder.encode(block["text"])
            end_offsets = n_tokens + np.cumsum(np.diff(offsets) + 1)
            tokens_file.write(
                np.insert(token_ids.astype(f"<u{token_bytes}"), offsets[1:], eos_id)
            )
            offsets_file.write(end_offsets.astype("<u8"))
            doc_id_writer.write(
                pa.record_batch([block["doc_id"]], _DOCUMENT_IDS_SCHEMA)
            )
            n_documents, n_tokens = n_documents + len(block), int(end_offsets[-1])
    return pa.record_batch(
        {
            "shard": [shard_id],
            "token_bytes": [token_bytes],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def _read_shard(
    folder: str, shard: dict[str, int], packed: bool
) -> Iterator[pa.RecordBatch]:
    path_prefix = _shard_path_prefix(folder, shard["shard"])
    token_bytes = shard["token_bytes"]
    with (
        store.open_random_access(f"{path_prefix}.tokens") as tokens_file,
        store.open_random_access(f"{path_prefix}.offsets") as offsets_file,
        store.open_random_access(f"{path_prefix}.arrow") as doc_id_file,
    ):
        if (tokens_file.size(), offsets_file.size()) != (
            token_bytes * shard["n_tokens"],
            8 * (shard["n_documents"] + 1),
        ):
            raise ValueError(
                f"the files of {path_prefix} do not have the sizes that the manifest gives"
            )
        doc_id_reader, n_read = pa.ipc.open_file(doc_id_file), 0
        for block in map(
            doc_id_reader.get_batch, range(doc_id_reader.num_record_batches)
        ):
            offsets = _numbers(offsets_file, 8, n_read, n_read + len(block) + 1).astype(
                np.int64
            )
            token_ids, local_offsets = (
                _numbers(tokens_file, token_bytes, offsets[0], offsets[-1]),
                offsets - offsets[0],
            )
            if packed:
                column = from_flat_bytes(
                    token_ids.astype("<u4"), 4 * local_offsets
                ).view(pa.binary())
            else:
                column = pa.ListArray.from_arrays(
                    local_offsets.astype(np.int32), token_ids.astype(np.int64)
                )
            starts = shard["first_token"] + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "start": starts,
                    "n_tokens": np.diff(offsets),
                    "token_ids": column,
                }
            )
            n_read += len(block)


def _numbers(file: pa.NativeFile, item_size: int, start: int, end: int) -> np.ndarray:
    """Read items [start, end) from a flat file of unsigned integers, zero-copy if the file is memory-mapped."""
    file.seek(item_size * start)
    return np.frombuffer(file.read_buffer(item_size * (end - start)), f"<u{item_size}")
