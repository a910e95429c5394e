"""A client for model servers that offer the usual chat completions and embeddings HTTP routes."""

import json
import random
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import IO, Any
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import numpy as np
import pyarrow as pa

from pactmill.functions.matrices import iter_chunks
from pactmill.operators.answers import ChatRequest

_EMBEDDING_BATCH_SIZE = 64


@dataclass(frozen=True)
class ModelEndpoint:
    """One served model. ``answer``, ``complete`` and ``embed`` plug into the jobs as they are.

    ``url`` is what precedes ``/chat/completions`` and ``/embeddings``. A call that times out or
    finds the server overloaded is tried ``retries`` more times, with growing pauses.
    """

    url: str
    model: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 120
    retries: int = 4
    pause_seconds: float = 1
    opener: Callable[..., IO[bytes]] = field(default=urlopen, repr=False)

    def answer(self, request: ChatRequest) -> str:
        """A ``generator``: the first choice for a question, under its sampling settings."""
        messages = {"system": request.system_prompt, "user": request.user_prompt}
        return self._chat(
            messages, max_tokens=request.max_tokens, temperature=request.temperature
        )

    def complete(self, prompt: str) -> str:
        """A ``model`` for clause extraction: the likeliest reply to a prompt."""
        return self._chat({"user": prompt}, temperature=0)

    def embed(self, texts: pa.Array) -> np.ndarray:
        """The ``encode`` of an ``Embedder``."""
        vectors = []
        for some in iter_chunks(texts, _EMBEDDING_BATCH_SIZE):
            found = self._post("embeddings", input=some.to_pylist())["data"]
            vectors += [
                item["embedding"]
                for item in sorted(found, key=lambda item: item["index"])
            ]
        return np.array(vectors)

    def _chat(self, messages: dict[str, str], **sampling: float) -> str:
        turns = [
            {"role": role, "content": content} for role, content in messages.items()
        ]
        reply = self._post("chat/completions", messages=turns, **sampling)
        return reply["choices"][0]["message"]["content"]

    def _post(self, route: str, **body: Any) -> dict[str, Any]:
        request = Request(
            f"{self.url.rstrip('/')}/{route}",
            json.dumps({"model": self.model, **body}).encode(),
            {"Content-Type": "application/json", **self.headers},
        )
        for attempt in range(self.retries):
            try:
                return self._send(request)
            except OSError as failure:
                if not _is_retryable(failure):
                    raise
                # The random part keeps many tasks from coming back at the same moment.
                time.sleep(self.pause_seconds * 2**attempt * (0.5 + random.random()))
        return self._send(request)

    def _send(self, request: Request) -> dict[str, Any]:
        with self.opener(request, timeout=self.timeout_seconds) as response:
            return json.load(response)


def _is_retryable(failure: OSError) -> bool:
    """Whether the same request could succeed later."""
    if not isinstance(failure, HTTPError):
        return True
    overloaded = failure.code == HTTPStatus.TOO_MANY_REQUESTS
    return overloaded or failure.code >= HTTPStatus.INTERNAL_SERVER_ERROR
