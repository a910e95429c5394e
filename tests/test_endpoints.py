"""Tests for ModelEndpoint with a fake URL, API key and responses. No network requests are made."""

import io
import json
from urllib.error import HTTPError

import pyarrow as pa
import pytest

from pactmill.endpoints import ModelEndpoint
from pactmill.queries.answers import generate_model_answers


def make_stub_endpoint(handler):
    def opener(request, timeout):
        return io.BytesIO(
            json.dumps(handler(request, json.loads(request.data))).encode()
        )

    headers = {"Authorization": "Bearer made-up"}
    return ModelEndpoint(
        "http://models.invalid/v1/", "m", headers, pause_seconds=0, opener=opener
    )


def test_request_includes_prompts_and_sampling_settings(spark, odd_dir):
    def echo(request, body):
        captured = [request.full_url, request.get_header("Authorization"), body]
        return {
            "choices": [{"message": {"content": json.dumps(captured)}}, {"message": {}}]
        }

    answers = generate_model_answers(
        spark, odd_dir, generator=make_stub_endpoint(echo).answer
    )
    url, authorization, body = json.loads(
        answers.where("request_id = 1").first().answer
    )
    assert (url, authorization) == (
        "http://models.invalid/v1/chat/completions",
        "Bearer made-up",
    )
    assert (body["model"], body["max_tokens"], body["temperature"]) == ("m", 600, 0.1)
    assert [message["role"] for message in body["messages"]] == ["system", "user"]
    assert body["messages"][1]["content"].startswith("Question: fees?")


def test_embeddings_preserve_input_order():
    def respond_in_reverse(request, body):
        data = [
            {"index": i, "embedding": [int(text)]}
            for i, text in enumerate(body["input"])
        ]
        return {"data": data[::-1]}

    vectors = make_stub_endpoint(respond_in_reverse).embed(
        pa.array(map(str, range(150)))
    )
    assert vectors.ravel().tolist() == list(range(150))


@pytest.mark.parametrize(
    "status, failures, calls, succeeds",
    [(429, 2, 3, True), (503, 9, 5, False), (400, 1, 1, False)],
)
def test_retries_only_transient_errors(status, failures, calls, succeeds):
    request_bodies = []

    def fail_then_succeed(request, body):
        request_bodies.append(body)
        if len(request_bodies) <= failures:
            raise HTTPError(request.full_url, status, "refused", {}, None)
        return {"choices": [{"message": {"content": "done"}}]}

    endpoint = make_stub_endpoint(fail_then_succeed)
    if succeeds:
        assert endpoint.complete("prompt") == "done"
    else:
        with pytest.raises(HTTPError):
            endpoint.complete("prompt")
    assert len(request_bodies) == calls


def test_repr_omits_api_key():
    assert "made-up" not in repr(make_stub_endpoint(print))
