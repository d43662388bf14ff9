"""Tests for the adapters for user-supplied models. The model, API token and responses are fake."""

import io
import json
import shutil
import time
import urllib.request
from urllib.error import HTTPError

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer, models, pre_tokenizers, processors
from tests.helpers import read_records, records
from trefoil.plans import retrieval
from trefoil.retrieval import generators
from trefoil.retrieval.encoders import (
    ENCODER_SETTING,
    SentenceEncoder,
    get_configured_encoder,
)

VOCABULARY = ["[UNK]", "[CLS]", "[SEP]", "low", "risk", "Tech"]
TOKEN_VECTORS = (
    np.random.default_rng(0).normal(size=(len(VOCABULARY), 384)).astype(np.float32)
)


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def message(*fields):
    """Encode a protobuf message from (field number, value) pairs, where each value is an int or bytes."""
    return b"".join(
        (
            encode_varint(field_number << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number << 3 | 2)
            + encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def build_lookup_model():
    """Build a serialized ONNX model that maps each token ID to its row in `TOKEN_VECTORS`."""

    def encode_value_info(name, element_type):
        return message((1, name), (2, message((1, message((1, element_type))))))

    node = message((1, b"table"), (1, b"input_ids"), (2, b"vectors"), (4, b"Gather"))
    embedding_table = message(
        (1, len(VOCABULARY)),
        (1, 384),
        (2, 1),
        (8, b"table"),
        (9, TOKEN_VECTORS.tobytes()),
    )
    inputs = (
        (11, encode_value_info(name, 7)) for name in (b"input_ids", b"attention_mask")
    )
    graph = message(
        (1, node),
        (2, b"lookup"),
        (5, embedding_table),
        *inputs,
        (12, encode_value_info(b"vectors", 1))
    )
    return message((1, 8), (7, graph), (8, message((2, 13))))


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("model")
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(VOCABULARY)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 2), ("[CLS]", 1))
    tokenizer.enable_truncation(3)
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "model.onnx").write_bytes(build_lookup_model())
    return str(model_dir)


def test_sentence_encoder_handles_text_longer_than_token_window(model_folder):
    embeddings = SentenceEncoder(model_folder, window=4, batch_size=2).load()(
        ["low", "low low low low risk", ""]
    )
    token_counts = np.array(
        [[0, 1, 1, 1, 0, 0], [0, 3, 3, 4, 1, 0], [0, 1, 1, 0, 0, 0]]
    )
    sums = token_counts @ TOKEN_VECTORS
    assert np.allclose(
        embeddings, sums / np.linalg.norm(sums, axis=1, keepdims=True), atol=1e-6
    )


def test_sentence_encoder_name_depends_on_model_content_not_path(
    model_folder, tmp_path
):
    copy_dir, modified_dir = (
        shutil.copytree(model_folder, tmp_path / parent / "model") for parent in "ab"
    )
    (modified_dir / "model.onnx").write_bytes(
        build_lookup_model().replace(b"lookup", b"second")
    )
    assert (
        SentenceEncoder(model_folder).name
        == SentenceEncoder(str(copy_dir)).name
        != SentenceEncoder(str(modified_dir)).name
    )


def test_encoder_and_generator_fallbacks_log_warnings(spark, caplog):
    get_configured_encoder(spark)
    generators.configured_generator(spark)
    assert ENCODER_SETTING in caplog.text and generators.ENDPOINT_SETTING in caplog.text


@pytest.mark.parametrize(("status", "calls_made"), [(429, 4), (503, 4), (401, 1)])
def test_chat_model_retries_only_transient_errors(monkeypatch, status, calls_made):
    calls = []

    def raise_http_error(request, timeout):
        calls.append(request)
        raise HTTPError(request.full_url, status, "refused", None, None)

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    with pytest.raises(HTTPError):
        generators.ChatModel("https://model.example", "small", pause_seconds=0)(
            generators.Request("q", "c", "p", 1)
        )
    assert len(calls) == calls_made


def test_model_calls_are_distributed_across_tasks_and_not_recomputed(
    spark, data_dir, monkeypatch
):
    def get_task_attempt_id(request):
        return str(TaskContext.get().taskAttemptId())

    monkeypatch.setattr(
        retrieval, "configured_generator", lambda spark: get_task_attempt_id
    )
    answers_df = retrieval.answer_with_language_model(
        spark, data_dir, threads=1
    ).filter("NOT failed")
    task_ids = {row["answer"] for row in records(answers_df)}
    assert len(task_ids) >= 3 and task_ids == {
        row["answer"] for row in records(answers_df)
    }


def test_chat_model_request_uses_zero_temperature(monkeypatch):
    calls = []

    def fake_urlopen(request, timeout):
        calls.append(request)
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": "It is low risk."}}]})
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("MODEL_TOKEN", "made-up")
    model = generators.ChatModel(
        "https://model.example/v1/chat/completions",
        "small",
        token_variable="MODEL_TOKEN",
    )
    assert (
        model(generators.Request("question", "context", "the prompt", 1))
        == "It is low risk."
    )
    expected_body = {
        "model": "small",
        "temperature": 0,
        "messages": [{"role": "user", "content": "the prompt"}],
    }
    assert [
        (json.loads(call.data), call.get_header("Authorization")) for call in calls
    ] == [(expected_body, "Bearer made-up")]


def test_unreachable_model_marks_questions_failed_without_failing_job(
    spark, awkward_dir, configure
):
    configure(
        {
            generators.ENDPOINT_SETTING: "nowhere://model",
            generators.MODEL_SETTING: "small",
        }
    )
    rows = records(retrieval.answer_with_language_model(spark, awkward_dir))
    assert len(rows) == len(read_records(awkward_dir, "chat_questions"))
    assert all(row["failed"] and row["model"] == "small" for row in rows)
    assert {row["error"].split(":")[0] for row in rows} == {
        "URLError",
        "ValueError",
        "LookupError",
    }
