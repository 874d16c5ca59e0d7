"""HTTP clients for the Ollama and OpenAI-compatible APIs, configured from Spark settings."""

import json
import logging
import os
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from jobsieve.judge.prompts import RUBRIC
from jobsieve.judge.providers import LiveProvider

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.jobsieve.judge"


@dataclass(frozen=True)
class _Client:
    url: str
    model: str
    timeout_seconds: float = 60
    rubric: str = RUBRIC
    temperature: float = 0.1
    max_tokens: int = 200

    def _post(self, path: str, payload: Mapping[str, Any], **headers: str) -> Any:
        request = urllib.request.Request(
            self.url.rstrip("/") + path,
            json.dumps({"model": self.model, **payload}).encode(),
            {"Content-Type": "application/json", **headers},
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)


@dataclass(frozen=True)
class OllamaClient(_Client):
    """Client for a model served by Ollama. A ``localhost`` URL resolves to each executor's own host."""

    model: str = "llama3.2:3b"

    def __call__(self, prompt: str) -> str | None:
        options = {"temperature": self.temperature, "num_predict": self.max_tokens}
        payload = {
            "system": self.rubric,
            "prompt": prompt,
            "stream": False,
            "options": options,
        }
        return self._post("/api/generate", payload).get("response")


@dataclass(frozen=True)
class ChatClient(_Client):
    """Client for an OpenAI-compatible chat API. The key is read on the executors and never appears in a query plan."""

    model: str = "gpt-4o-mini"
    key_variable: str = "OPENAI_API_KEY"

    def __call__(self, prompt: str) -> str | None:
        payload = {
            "messages": [
                {"role": "system", "content": self.rubric},
                {"role": "user", "content": prompt},
            ],
            "temperature": self.temperature,
            "max_tokens": self.max_tokens,
            "response_format": {"type": "json_object"},
        }
        key = os.environ.get(self.key_variable)
        response = self._post(
            "/chat/completions",
            payload,
            **({"Authorization": f"Bearer {key}"} if key else {}),
        )
        return response["choices"][0]["message"]["content"]


def configured_providers(spark: SparkSession) -> list[LiveProvider]:
    """Return the live providers that have a URL configured, ``local`` before ``hosted``.

    The config keys are ``spark.jobsieve.judge.<provider>.`` + ``url``, ``model``, ``timeout_seconds``,
    ``tasks`` and ``threads``.
    """

    def read_config(provider: str, **types: type) -> dict[str, Any]:
        values = {
            name: spark.conf.get(f"{SETTING_PREFIX}.{provider}.{name}", None)
            for name in types
        }
        return {
            name: types[name](value)
            for name, value in values.items()
            if value is not None
        }

    providers = []
    for name, client_cls in (("local", OllamaClient), ("hosted", ChatClient)):
        config = read_config(name, url=str, model=str, timeout_seconds=float)
        if "url" in config:
            providers.append(
                LiveProvider(
                    name,
                    client_cls(**config),
                    **read_config(name, tasks=int, threads=int),
                )
            )
    if not providers:
        log.warning(
            "No %s.<provider>.url is set, so every verdict will be 'unavailable'",
            SETTING_PREFIX,
        )
    return providers
