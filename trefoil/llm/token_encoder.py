"""Batch text encoding with a `tokenizers` definition, using a cache to avoid re-tokenizing repeated words."""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from trefoil.llm.words import (
    SPACE,
    to_flat_bytes,
    from_flat_bytes,
    counts_to_offsets,
    to_string_array,
)

# Capacity of each worker's token id cache, in bytes of distinct text pieces (about 300,000 words).
REMEMBERED_BYTES = 3 << 20

# UTF-8 lead bytes of every character that a regex may treat as whitespace.
_WHITE_SPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Characters that often follow a word. Unless split off, each would create another cache entry for that word.
_WORD_TERMINATORS = b".,;:!?\n"
_PIECES_PER_CALL = 256


class BlockEncoder:
    """An encoder that exactly matches `Tokenizer.encode(text, add_special_tokens=False)`, with no truncation or padding.

    A plain byte-level tokenizer always starts a new token at a space followed by a non-whitespace character, and at
    punctuation after a letter. Texts are split at these boundaries into pieces, most of which are cache hits. Other
    tokenizers receive the texts unsplit. With `specials_as_text`, special token strings are encoded as ordinary text.
    """

    def __init__(self, definition: str, specials_as_text: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        vocabulary = self._tokenizer.get_vocab()
        self.id_limit = max(vocabulary.values()) + 1
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

        settings = json.loads(definition)
        self._by_pieces = _is_plain_byte_level_bpe(settings)
        self._token_bytes = np.zeros(self.id_limit, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_piece = np.ones(256, bool)
        self._opens_piece[list(_WHITE_SPACE_LEAD_BYTES)] = False
        for token in settings["added_tokens"]:
            content = token["content"].encode()
            self._token_bytes[token["id"]], self._opens_piece[content[0]] = (
                len(content),
                False,
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the `len(texts) + 1` offsets into them. Nulls count as empty texts."""
        texts = to_string_array(texts)
        if not self._by_pieces:
            return self._encode_each(texts.to_pylist())
        data, text_starts = to_flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == SPACE) & self._opens_piece[data[1:]]
        terminator_offsets = np.flatnonzero(
            np.isin(np.arange(256), list(_WORD_TERMINATORS))[data]
        )
        is_boundary[terminator_offsets[_IS_LETTER[data[terminator_offsets - 1]]]] = True
        # Don't split at a trailing space: the byte after it belongs to the next text.
        is_boundary[text_starts - 1] = False
        is_boundary[text_starts] = True
        piece_starts = np.flatnonzero(is_boundary)
        packed_ids, offsets = to_flat_bytes(
            self._look_up(from_flat_bytes(data, piece_starts))
        )
        return (
            packed_ids.view("<u4"),
            offsets[np.searchsorted(piece_starts, text_starts)] // 4,
        )

    def _look_up(self, pieces: pa.StringArray) -> pa.BinaryArray:
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, pieces]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_pieces(dict_encoded.dictionary[n_cached:])]
        )
        # Frequent words tend to be cached early, so evict the newest entries first.
        cumulative_bytes = to_flat_bytes(dict_encoded.dictionary)[1][1:]
        n_retained = (
            len(cumulative_bytes)
            if (cumulative_bytes <= REMEMBERED_BYTES).all()
            else np.searchsorted(cumulative_bytes, REMEMBERED_BYTES * 3 // 4)
        )
        self._known, self._known_ids = (
            dict_encoded.dictionary[:n_retained],
            ids[:n_retained],
        )
        return ids.take(dict_encoded.indices[n_cached:])

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.BinaryArray:
        """Return each piece's packed ids, concatenating pieces at guaranteed token boundaries to save calls."""
        data, starts = to_flat_bytes(pieces)
        first_offsets = starts[:-1]
        second_offsets = np.minimum(starts[:-1] + 1, starts[1:] - 1)
        merge_with_previous = (data[first_offsets] == SPACE) & self._opens_piece[
            data[second_offsets]
        ]
        merge_with_previous[::_PIECES_PER_CALL] = False
        ids, _ = self._encode_each(
            from_flat_bytes(
                data, np.append(first_offsets[~merge_with_previous], len(data))
            ).to_pylist()
        )
        return from_flat_bytes(
            ids, 4 * np.searchsorted(counts_to_offsets(self._token_bytes[ids]), starts)
        ).view(pa.binary())

    def _encode_each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts, 64)
        )
        ids = [encoding.ids for encoding in chain.from_iterable(encoded_batches)]
        return np.fromiter(chain.from_iterable(ids), "<u4"), counts_to_offsets(
            list(map(len, ids))
        )


def _is_plain_byte_level_bpe(settings: dict) -> bool:
    """Check for byte-level BPE with the default split regex, a token for every byte and no extra processing."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            set(token["content"].encode()) & {SPACE, *_WORD_TERMINATORS}
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in settings["added_tokens"]
        )
    )
