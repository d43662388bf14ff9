"""Splitting a block of texts into words with array operations, so that no Python code runs per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in blocks of about this size, which bounds a task's memory and suits the CPU cache.
BLOCK_BYTES = 1 << 20
SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """A byte translation that lower-cases A-Z and turns every separator into a space."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Words are what stands between ASCII white space.
WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
# Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class TokenizedTexts:
    """The lower-cased words of some texts, numbered through all of them. A null text has none.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` owns the words from `bounds[t]` up to `bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array, folding: bytes) -> None:
        data, self.text_starts = to_flat_bytes(
            pc.binary_join_element_wise(to_string_array(texts), "", " ")
        )
        # The padding lets eight bytes be read at any place in a word.
        self.data = np.frombuffer(
            data.tobytes().translate(folding) + b" " * 8, np.uint8
        )
        edges = np.flatnonzero(np.diff(self.data != SPACE, prepend=False))
        self.starts, self.ends = edges.reshape(-1, 2).T.copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.StringArray:
        """All words as a column."""
        return from_flat_bytes(
            self.data[self.data != SPACE], counts_to_offsets(self.ends - self.starts)
        )

    def joined(self) -> tuple[bytes, np.ndarray]:
        """All words with one space after each, and where each begins."""
        kept = self.data != SPACE
        kept[self.ends] = True
        return self.data[kept].tobytes(), counts_to_offsets(self.ends - self.starts + 1)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        lengths = self.ends - self.starts
        word, chunk = expand_run_lengths((lengths + 7) // 8)
        chunks = self.packed(self.starts[word] + 8 * chunk, lengths[word] - 8 * chunk)
        return np.add.reduceat(
            splitmix64_mix(splitmix64_mix(chunks) + chunk.view(np.uint64)),
            np.flatnonzero(chunk == 0),
        )

    def packed(self, places: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The bytes at each place as one number, up to the given length and at most eight."""
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[places] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def remaining(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its text."""
        return self.bounds[self.owners + 1] - np.arange(len(self))

    def tiles(self, stride: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and end of runs of `length` words, one at every `stride` words of a text and cut at its end."""
        text, number = expand_run_lengths(-(-self.counts // stride))
        first = self.bounds[text] + number * stride
        return first, np.minimum(first + length, self.bounds[text + 1])


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches with a `text` column into blocks of whole rows."""
    for batch in batches:
        for rows in block_ranges(batch["text"], block_bytes):
            yield batch[rows]


def block_ranges(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Ranges of rows that hold at most `block_bytes` before their last text."""
    _, offsets = to_flat_bytes(to_string_array(texts))
    firsts = np.flatnonzero(np.diff(offsets[:-1] // block_bytes, prepend=-1)).tolist()
    return list(map(slice, firsts, [*firsts[1:], len(texts)]))


def to_string_array(texts: pa.Array) -> pa.StringArray:
    """The texts with nulls made empty, whichever string type the session sends."""
    return texts.cast(pa.string()).fill_null("")


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, and where each value begins and the last ends."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """The reverse of `flat_bytes`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def slices_to_list_array(
    values: pa.Array | np.ndarray, first: np.ndarray, end: np.ndarray
) -> pa.ListArray:
    """A column of the lists `values[first:end]`."""
    run, step = expand_run_lengths(end - first)
    return pa.ListArray.from_arrays(
        counts_to_offsets(end - first).astype(np.int32), values.take(first[run] + step)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Zero and then the running totals."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given lengths, each entry's run and its place in that run."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - counts_to_offsets(counts)[run]


def shingle_hashes(word_hashes: np.ndarray, width: int, salt: int = 0) -> np.ndarray:
    """A hash of the `width` words that start at each word. It means nothing where fewer remain in the text."""
    hashes = np.full(len(word_hashes), salt, np.uint64)
    for step in range(width):
        hashes = splitmix64_mix(hashes + np.roll(word_hashes, -step))
    return hashes


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The output function of SplitMix64 (Steele et al., 2014), a one-to-one mixing of 64 bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
