import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import read_records, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from trefoil.llm import queries, token_encoder
from trefoil.llm.token_encoder import BlockEncoder
from trefoil.llm.token_shards import read_token_shards, write_token_shards
from trefoil.sources.files import IncompleteDatasetError

TEXT_FRAGMENTS = [*"  \n\t\xa0\u3000\x85\x1c'É7.,<😀", "the", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("name", "specials_as_text"),
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_block_encoder_matches_reference_tokenizer(name, specials_as_text, monkeypatch):
    monkeypatch.setattr(token_encoder, "REMEMBERED_BYTES", 200)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    encoder = BlockEncoder(tokenizer_json, specials_as_text)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = specials_as_text

    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            max_size=6,
        )
    )
    @settings(deadline=None, max_examples=500)
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_token_ids_match()


@pytest.mark.parametrize(("end_id", "width"), [(2, 2), (70_000, 4)])
def test_shards_store_all_rows_in_order_as_flat_files(
    spark, tmp_path, tokenizer_file, plain_ids, end_id, width
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 250_000),
        *(random_text(n, 30) for n in range(60)),
        "twice",
        "twice",
        "no id",
    ]
    ids = [*range(-5, len(texts) - 8), 2**62, 2**62, None]
    corpus = with_conflicting_columns(documents(spark, texts[::-1], ids[::-1]))
    output_dir = tmp_path / "token [shards]"
    manifest = records(
        write_token_shards(
            corpus, str(output_dir), tokenizer_file, end_id, shards=4
        ).orderBy("shard")
    )
    expected = [[*plain_ids(text), end_id] for text in texts]
    starts = np.cumsum([0, *map(len, expected)]).tolist()

    assert len(manifest) == 4
    for shard in manifest:
        tokens = np.memmap(
            output_dir / f"shard-{shard['shard']:07}.tokens", f"<u{width}", "r"
        )
        offsets = np.memmap(
            output_dir / f"shard-{shard['shard']:07}.offsets", "<u8", "r"
        )
        doc_slice = slice(
            shard["first_document"], shard["first_document"] + shard["n_documents"]
        )
        assert [
            tokens[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected[doc_slice]
        assert shard["first_token"] == starts[doc_slice.start]
    stored_rows = records(read_token_shards(spark, str(output_dir)).orderBy("start"))
    assert [tuple(row.values()) for row in stored_rows] == list(
        zip(ids, starts, map(len, expected), expected)
    )


def test_rejects_existing_output_and_corrupt_or_incomplete_shards(
    spark, tmp_path, tokenizer_file
):
    corpus = documents(spark, ["some words"])
    with pytest.raises(IncompleteDatasetError):
        read_token_shards(spark, str(tmp_path))
    write_token_shards(corpus, str(tmp_path), tokenizer_file, 2)
    with pytest.raises(FileExistsError):
        write_token_shards(corpus, str(tmp_path), tokenizer_file, 2)
    next(tmp_path.glob("*.tokens")).write_bytes(b"\0\0")
    with pytest.raises(Exception, match="sizes that the manifest gives"):
        read_token_shards(spark, str(tmp_path)).collect()


def test_store_tokens_handles_empty_input(spark, tmp_path):
    assert queries.store_tokens(documents(spark, []), str(tmp_path)).collect() == []


def test_manifest_lists_offset_and_checksum_per_document(spark, data_dir, plain_ids):
    expected, start = [], 0
    for row in sorted(
        read_records(data_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*plain_ids(row["text"]), 2], "<u4")
        expected.append(
            {
                "doc_id": row["doc_id"],
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": zlib.crc32(ids),
            }
        )
        start += len(ids)
    assert (
        records(queries.token_shard_manifest(spark, data_dir).orderBy("doc_id"))
        == expected
    )
