"""Pluggable encoders for embedding text columns."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from trefoil.schemas import EMBEDDING
from trefoil.vectors import squared_norms, to_lists

logger = logging.getLogger(__name__)

DIMENSIONS = 384
ENCODER_SETTING = "spark.trefoil.encoder.folder"
# Encoding uses far more memory than the input text, so limit the number of texts per call.
ENCODE_BATCH_SIZE = 512

EncodeFn = Callable[[list[str]], np.ndarray]

# Byte translation table that lowercases ASCII letters, keeps digits and maps everything else to a space.
_TOKEN_TRANSLATION_TABLE = bytes(
    byte if bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()


class Encoder(Protocol):
    """A picklable text encoder specification. Its `name` is stored with the embeddings it produces."""

    name: str
    dimensions: int

    def load(self) -> EncodeFn:
        """Load the model and return a function that maps each text to a vector. Called once per task."""


@dataclass(frozen=True)
class HashingEncoder:
    """Encode token counts as unit vectors by feature hashing (Weinberger et al., 2009). Lexical, not semantic."""

    dimensions: int = DIMENSIONS

    @property
    def name(self) -> str:
        return f"md5-hashing-{self.dimensions}"

    def load(self) -> EncodeFn:
        return self._encode

    def _encode(self, texts: list[str]) -> np.ndarray:
        normalized_texts = pa.array(
            [text.encode().translate(_TOKEN_TRANSLATION_TABLE) for text in texts],
            pa.binary(),
        )
        token_lists = pc.ascii_split_whitespace(normalized_texts.view(pa.string()))
        tokens = token_lists.flatten().dictionary_encode()
        vocabulary = tokens.dictionary.view(pa.binary()).to_pylist()
        digests = b"".join(
            [hashlib.md5(token, usedforsecurity=False).digest() for token in vocabulary]
        )
        buckets = np.frombuffer(digests, ">u4")[::4] % self.dimensions

        token_ids = tokens.indices.to_numpy()
        flat_indices = (
            token_lists.value_parent_indices().to_numpy() * self.dimensions
            + buckets[token_ids]
        )
        # Splitting produces an empty token when a text starts or ends with a separator.
        non_empty = pc.binary_length(tokens.dictionary).to_numpy()[token_ids] > 0
        counts = np.bincount(flat_indices, non_empty, len(texts) * self.dimensions)
        return l2_normalize(counts.reshape(len(texts), self.dimensions))


@dataclass(frozen=True)
class SentenceEncoder:
    """A pretrained sentence model, from a folder with `model.onnx` and `tokenizer.json` on every machine.

    The vector is the mean of the token vectors, scaled to length 1. A text longer than the model's
    window is read window by window, so all of it counts. Needs `onnxruntime` and `tokenizers`.
    """

    folder: str
    dimensions: int = DIMENSIONS
    window: int = 256
    batch_size: int = 32

    @cached_property
    def name(self) -> str:
        """A fingerprint of the model, tokenizer and settings that affect embeddings, independent of the path."""
        digest = hashlib.sha256()
        for file_name in ("model.onnx", "tokenizer.json"):
            with open(f"{self.folder}/{file_name}", "rb") as file:
                digest.update(hashlib.file_digest(file, "sha256").digest())
        return f"sentence-{digest.hexdigest()[:16]}-{self.window}-{self.dimensions}"

    def load(self) -> EncodeFn:
        try:
            import onnxruntime
            from tokenizers import Tokenizer
        except ImportError as error:
            raise ImportError(
                "SentenceEncoder needs onnxruntime and tokenizers on the executors"
            ) from error

        tokenizer = Tokenizer.from_file(f"{self.folder}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_text_tokens = self.window - tokenizer.num_special_tokens_to_add(False)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(f"{self.folder}/model.onnx", options)

        def tokenize_into_windows(text: str) -> list[list[int]]:
            tokens = tokenizer.encode(text, add_special_tokens=False)
            tokens.truncate(max_text_tokens)
            encoding = tokenizer.post_process(tokens)
            return [
                window.ids for window in (encoding, *encoding.overflowing) if window.ids
            ]

        def sum_token_embeddings(windows: tuple[list[int], ...]) -> np.ndarray:
            lengths = np.array([len(window) for window in windows])
            mask = np.arange(lengths.max()) < lengths[:, None]
            input_ids = np.zeros(mask.shape, np.int64)
            input_ids[mask] = np.concatenate(windows)
            input_feed = {
                "input_ids": input_ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(input_ids),
            }
            token_embeddings = model.run(
                None, {node.name: input_feed[node.name] for node in model.get_inputs()}
            )[0]
            return (token_embeddings * mask[:, :, None]).sum(axis=1)

        def encode(texts: list[str]) -> np.ndarray:
            # Batch windows of similar length together to minimize padding.
            indexed_windows = [
                (row, window)
                for row, text in enumerate(texts)
                for window in tokenize_into_windows(text)
            ]
            indexed_windows.sort(key=lambda item: len(item[1]))
            sums = np.zeros((len(texts), self.dimensions))
            for start in range(0, len(indexed_windows), self.batch_size):
                row_indices, windows = zip(
                    *indexed_windows[start : start + self.batch_size]
                )
                np.add.at(sums, list(row_indices), sum_token_embeddings(windows))
            return l2_normalize(sums)

        return encode


DEFAULT_ENCODER = HashingEncoder()


def get_configured_encoder(spark: SparkSession) -> Encoder:
    """Return the sentence encoder at `spark.trefoil.encoder.folder`. If unset, warn and use the hashing encoder."""
    folder = spark.conf.get(ENCODER_SETTING, None)
    if folder:
        return SentenceEncoder(folder)
    logger.warning(
        "%s is not set: texts are embedded by their words, not by their meaning",
        ENCODER_SETTING,
    )
    return DEFAULT_ENCODER


def embed_text(
    df: DataFrame, column: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Encode a text column into `embedding`, preserving nulls. Only the text column is sent to Python workers."""

    @arrow_udf(EMBEDDING)
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder.load()
        for batch in batches:
            texts = batch.dictionary_encode()
            vectors = to_lists(_encode_in_batches(texts.dictionary, encode, encoder))
            for start in range(0, len(texts), ENCODE_BATCH_SIZE):
                yield vectors.take(texts.indices.slice(start, ENCODE_BATCH_SIZE))
            del vectors

    # Mark the UDF nondeterministic so that the optimizer does not copy it into a filter and evaluate it twice.
    return df.withColumn("embedding", embed.asNondeterministic()(column))


def _encode_in_batches(
    texts: pa.Array, encode: EncodeFn, encoder: Encoder
) -> np.ndarray:
    vectors = np.empty((len(texts), encoder.dimensions), np.float32)
    for start in range(0, len(texts), ENCODE_BATCH_SIZE):
        batch = texts.slice(start, ENCODE_BATCH_SIZE).to_pylist()
        encoded = np.asarray(encode(batch), np.float32)
        expected_shape = (len(batch), encoder.dimensions)
        if encoded.shape != expected_shape:
            raise ValueError(
                f"encoder {encoder.name} returned shape {encoded.shape} instead of {expected_shape}"
            )
        vectors[start : start + len(batch)] = encoded
    return vectors


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize each row to unit length in place. All-zero rows are left unchanged."""
    norms = np.sqrt(squared_norms(vectors))
    vectors /= np.where(norms > 0, norms, 1)[:, None]
    return vectors
