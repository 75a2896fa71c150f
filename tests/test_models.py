"""Tests for model calls: rate limits, retries, wire formats and configuration. No network requests are made.

The API key, URLs and all responses are fake test values.
"""

import io
import json
import pickle
import threading
import time
import urllib.error
import urllib.request

import pytest

from wardline.models import offline
from wardline.models.calls import ModelCaller, CallLimits, ModelBusyError
from wardline.models.config import parse_model_config
from wardline.models.hosted import (
    ChatModel,
    ImageModel,
    MessagesModel,
    Response,
    SpeechModel,
    post,
)

KEY = "made-up-key"
URL = "https://models.invalid/v1"


@pytest.fixture(autouse=True)
def key(monkeypatch):
    monkeypatch.setenv("TEST_MODEL_KEY", KEY)


def test_errors_and_invalid_outputs_are_isolated_per_row():
    def model(prompt):
        return {"good": "fine", "bytes": b"x", "half": "\ud800"}[prompt]

    succeeded, skipped, *failed = ModelCaller(model, str, CallLimits()).call_all(
        ["good", None, "unknown", "bytes", "half"]
    )
    assert (succeeded, skipped) == ((b"fine", None), (None, None))
    assert [error.split(":")[0] for _, error in failed] == [
        "KeyError",
        "TypeError",
        "UnicodeEncodeError",
    ]


@pytest.mark.parametrize(
    ("error", "tries"), [(ModelBusyError("busy", 0.05), 3), (ValueError("refused"), 1)]
)
def test_retries_only_on_model_busy_error(error, tries):
    call_times = []

    def model(prompt):
        call_times.append(time.monotonic())
        raise error

    ((output, message),) = ModelCaller(
        model, str, CallLimits(backoff_seconds=0)
    ).call_all(["a"])
    assert output is None and str(error) in message and len(call_times) == tries
    assert call_times[-1] - call_times[0] >= 0.05 * (tries - 1)


def test_rate_limit_is_divided_across_tasks():
    start_time = time.monotonic()
    ModelCaller(
        str, str, CallLimits(tasks=4, threads=8, calls_per_second=400)
    ).call_all(["a"] * 31)
    assert time.monotonic() - start_time >= 0.3


def test_calls_run_concurrently_and_preserve_input_order():
    barrier = threading.Barrier(3, timeout=10)

    def model(prompt):
        barrier.wait()
        return prompt

    assert ModelCaller(model, str, CallLimits(threads=3)).call_all("abc") == [
        (b"a", None),
        (b"b", None),
        (b"c", None),
    ]


def test_rate_limit_requires_task_count():
    with pytest.raises(ValueError, match="tasks"):
        CallLimits(calls_per_second=5)


@pytest.mark.parametrize(
    ("kind", "fields", "answer", "output"),
    [
        (
            ChatModel,
            {
                "messages": [
                    {"role": "system", "content": "Help."},
                    {"role": "user", "content": "Hi"},
                ]
            },
            b'{"choices": [{"message": {"content": "Hello"}}]}',
            "Hello",
        ),
        (
            MessagesModel,
            {"system": "Help.", "messages": [{"role": "user", "content": "Hi"}]},
            b'{"content": [{"type": "other"}, {"type": "text", "text": "Hello"}]}',
            "Hello",
        ),
        (
            ImageModel,
            {"prompt": "Help.\n\nHi", "response_format": "b64_json"},
            b'{"data": [{"b64_json": "AAE="}]}',
            b"\0\1",
        ),
        (SpeechModel, {"input": "Hi"}, b"\xff\xfb", b"\xff\xfb"),
    ],
)
def test_wire_formats(kind, fields, answer, output):
    def fake_send(url, headers, body, timeout):
        assert url == URL and any(KEY in value for value in headers.values())
        assert json.loads(body) == {"model": "m", **fields, "max_tokens": 5}
        return Response(200, answer)

    assert (
        kind(URL, "m", "TEST_MODEL_KEY", send=fake_send)(
            "Hi", "Help.", {"max_tokens": 5}
        )
        == output
    )


@pytest.mark.parametrize(
    ("status", "error"),
    [(401, RuntimeError), (429, ModelBusyError), (503, ModelBusyError)],
)
def test_http_errors_are_classified_and_redact_api_key(status, error):
    model = ChatModel(
        URL,
        "m",
        "TEST_MODEL_KEY",
        send=lambda *_: Response(status, f"bad key {KEY}".encode()),
    )
    with pytest.raises(error, match="bad key <key>"):
        model("Hi", "", {})


def test_api_key_is_not_serialized_with_model():
    assert KEY.encode() not in pickle.dumps(ChatModel(URL, "m", "TEST_MODEL_KEY"))
    with pytest.raises(LookupError, match="NO_SUCH_KEY"):
        ChatModel(URL, "m", "NO_SUCH_KEY")("Hi", "", {})


def test_post_returns_error_response_and_omits_headers_from_redirects(monkeypatch):
    def fake_urlopen(request, timeout):
        assert not request.headers and request.unredirected_hdrs == {
            "Authorization": KEY
        }
        raise urllib.error.HTTPError(
            URL, 429, "slow down", {"Retry-After": "7"}, io.BytesIO(b"later")
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert post(URL, {"Authorization": KEY}, b"{}", 1) == Response(429, b"later", 7.0)


def test_config_resolves_models_by_role():
    config = parse_model_config(f"""
        limits = {{tasks = 2, calls_per_second = 5}}
        assessor = {{format = "chat", url = "{URL}", model = "m", key_variable = "TEST_MODEL_KEY"}}
        planner = {{callable = "wardline.models.offline:TEXT"}}
        """)
    assert (
        config["assessor"] == ChatModel(URL, "m", "TEST_MODEL_KEY")
        and config["planner"] is offline.TEXT
    )
    assert config.limits == CallLimits(tasks=2, calls_per_second=5)
    with pytest.raises(ValueError, match="painter"):
        config["painter"]


@pytest.mark.parametrize(
    "text",
    ['a = {format = "smoke"}', 'a = {format = "chat"}', "limits = {speed = 1}", "a ="],
)
def test_rejects_invalid_config(text):
    with pytest.raises(ValueError):
        parse_model_config(text)
