"""HTTP clients for hosted models, supporting the common chat, messages, image and speech API formats.

A model stores only the *name* of the environment variable containing its API key. The key is read on the
executor for each call, so it never appears in a plan, task or output, and it is redacted from error messages.
"""

import base64
import http.client
import json
import os
import urllib.error
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from wardline.models.calls import ModelBusyError

Params = Mapping[str, object]


@dataclass(frozen=True)
class Response:
    """An HTTP response, including its ``Retry-After`` delay in seconds."""

    status: int
    body: bytes
    retry_after: float = 0.0


def post(url: str, headers: Mapping[str, str], body: bytes, timeout: float) -> Response:
    """Send a POST request. Headers contain the API key, so they are not forwarded on redirects."""
    request = urllib.request.Request(url, body)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return Response(response.status, response.read())
    except urllib.error.HTTPError as error:
        retry_after = error.headers.get("Retry-After", "")
        return Response(
            error.code,
            error.read(),
            float(retry_after) if retry_after.isdecimal() else 0.0,
        )


@dataclass(frozen=True)
class HostedModel(ABC):
    """Base client for ``model`` served at ``url``. Set ``send`` to use another transport, such as a pooled client."""

    url: str
    model: str
    key_variable: str
    timeout_seconds: float = 120.0
    send: Callable[[str, Mapping[str, str], bytes, float], Response] = post

    @property
    def identity(self) -> str:
        return f"{self.model} at {self.url}"

    def __call__(self, prompt: str, mission: str, params: Params) -> str | bytes:
        api_key = os.environ.get(self.key_variable, "").strip()
        if not api_key or not api_key.isprintable():
            raise LookupError(f"{self.key_variable} holds no key on this executor")
        headers = {"Content-Type": "application/json", **self.credentials(api_key)}
        body = json.dumps(
            {"model": self.model, **self.request(prompt, mission), **params}
        ).encode()
        try:
            response = self.send(self.url, headers, body, self.timeout_seconds)
        except (OSError, http.client.HTTPException) as error:
            raise ModelBusyError(str(error).replace(api_key, "<key>")) from None
        if response.status == 200:
            return self.output(response.body)
        error_message = f"HTTP {response.status}: {response.body.decode(errors='replace').replace(api_key, '<key>')}"
        if response.status in (408, 429) or response.status >= 500:
            raise ModelBusyError(error_message, response.retry_after)
        raise RuntimeError(error_message)

    def credentials(self, api_key: str) -> dict[str, str]:
        """Return the authentication headers."""
        return {"Authorization": f"Bearer {api_key}"}

    @abstractmethod
    def request(self, prompt: str, mission: str) -> dict:
        """Build the request body fields. The stage's parameters are merged in afterwards."""

    @abstractmethod
    def output(self, body: bytes) -> str | bytes:
        """Extract the model output from a successful response body."""


class ChatModel(HostedModel):
    """Text client for a ``/chat/completions`` endpoint."""

    def request(self, prompt: str, mission: str) -> dict:
        system = [{"role": "system", "content": mission}] if mission else []
        return {"messages": [*system, {"role": "user", "content": prompt}]}

    def output(self, body: bytes) -> str:
        return json.loads(body)["choices"][0]["message"]["content"]


class MessagesModel(HostedModel):
    """Text client for a ``/messages`` endpoint, which requires a token limit and an API version."""

    def credentials(self, api_key: str) -> dict[str, str]:
        return {"x-api-key": api_key, "anthropic-version": "2023-06-01"}

    def request(self, prompt: str, mission: str) -> dict:
        system = {"system": mission} if mission else {}
        return {
            **system,
            "messages": [{"role": "user", "content": prompt}],
            "max_tokens": 2_048,
        }

    def output(self, body: bytes) -> str:
        return "".join(
            block["text"]
            for block in json.loads(body)["content"]
            if block["type"] == "text"
        )


class ImageModel(HostedModel):
    """Image client for an ``/images/generations`` endpoint. The system prompt is prepended to the prompt."""

    def request(self, prompt: str, mission: str) -> dict:
        return {
            "prompt": f"{mission}\n\n{prompt}" if mission else prompt,
            "response_format": "b64_json",
        }

    def output(self, body: bytes) -> bytes:
        return base64.b64decode(json.loads(body)["data"][0]["b64_json"])


class SpeechModel(HostedModel):
    """Speech client for an ``/audio/speech`` endpoint. The system prompt is omitted so it is not read aloud."""

    def request(self, prompt: str, mission: str) -> dict:
        return {"input": prompt}

    def output(self, body: bytes) -> bytes:
        return body


MODEL_CLASSES = {
    "chat": ChatModel,
    "messages": MessagesModel,
    "image": ImageModel,
    "speech": SpeechModel,
}
