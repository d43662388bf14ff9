"""Answer generators: picklable callables that take a `Request` and return the answer text.

A generator raises an exception if it cannot answer. Only that question is marked as failed.
"""

from __future__ import annotations

import json
import logging
import os
import time
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from typing import NamedTuple
from urllib.error import HTTPError

from pyspark.sql import SparkSession

from trefoil.functions.text import WHITE_SPACE

logger = logging.getLogger(__name__)

ENDPOINT_SETTING = "spark.trefoil.generator.endpoint"
MODEL_SETTING = "spark.trefoil.generator.model"


class Request(NamedTuple):
    """A question, its retrieved context and the prompt built from both."""

    question: str | None
    context: str
    prompt: str
    hit_count: int


Generator = Callable[[Request], str]


def first_line(request: Request) -> str:
    """Return the first line of the nearest chunk as the answer, without calling a model."""
    return request.context.partition("\n")[0]


def quote_context(request: Request) -> str:
    """Like `first_line`, but raise if the question is blank or the context is empty."""
    _require_question(request)
    if not request.context:
        raise LookupError("the context is empty")
    return first_line(request)


def require_grounding(generator: Generator) -> Generator:
    """Wrap `generator` to raise if the question is blank or has no hits, preventing ungrounded answers."""

    def generate(request: Request) -> str:
        _require_question(request)
        if not request.hit_count:
            raise LookupError("no chunk was retrieved")
        return generator(request)

    return generate


@dataclass(frozen=True)
class ChatModel:
    """A chat completions client that uses temperature 0. The endpoint must be reachable from the executors.

    `token_variable` names the executor environment variable that holds a bearer token. Timeouts, connection
    errors and HTTP 429 or 5xx responses are retried with exponential backoff.
    """

    endpoint: str
    model: str
    timeout_seconds: float = 120
    token_variable: str | None = None
    retries: int = 3
    pause_seconds: float = 1

    def __call__(self, request: Request) -> str:
        for attempt in range(self.retries):
            try:
                return self._ask(request)
            except OSError as error:
                if not _is_transient_error(error):
                    raise
                time.sleep(self.pause_seconds * 2**attempt)
        return self._ask(request)

    def _ask(self, request: Request) -> str:
        body = {
            "model": self.model,
            "temperature": 0,
            "messages": [{"role": "user", "content": request.prompt}],
        }
        headers = {"Content-Type": "application/json"}
        if self.token_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.token_variable]}"
        http_request = urllib.request.Request(
            self.endpoint, json.dumps(body).encode(), headers
        )
        with urllib.request.urlopen(
            http_request, timeout=self.timeout_seconds
        ) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def configured_generator(spark: SparkSession) -> Generator:
    """Return the chat model configured by `spark.trefoil.generator.endpoint` and `.model`.

    Logs a warning and falls back to `first_line` if the endpoint is not set.
    """
    endpoint = spark.conf.get(ENDPOINT_SETTING, None)
    if endpoint:
        return ChatModel(endpoint, spark.conf.get(MODEL_SETTING))
    logger.warning(
        "%s is not set: each answer only quotes the nearest chunk", ENDPOINT_SETTING
    )
    return first_line


def _is_transient_error(error: OSError) -> bool:
    if isinstance(error, HTTPError):
        return (
            error.code == HTTPStatus.TOO_MANY_REQUESTS
            or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
        )
    return isinstance(getattr(error, "reason", error), (TimeoutError, ConnectionError))


def _require_question(request: Request) -> None:
    if not (request.question or "").strip(WHITE_SPACE):
        raise ValueError("the question is blank")
