"""Receivers are callables that map a request to a response. They run on the executors."""

from __future__ import annotations

import base64
import http.client
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import urlsplit


class Request(NamedTuple):
    company_id: int
    body: str


class Response(NamedTuple):
    """A receiver's response. On a transport failure, ``error`` is set and there is no status."""

    status_code: int | None
    body: str | None
    error: str | None = None


Receiver = Callable[[Request], Response]


def network_handlers() -> list[urllib.request.BaseHandler]:
    """Return HTTP(S) handlers that don't follow redirects, so credentials can't leak to other hosts."""
    return [
        urllib.request.ProxyHandler(),
        urllib.request.HTTPHandler(),
        urllib.request.HTTPSHandler(),
    ]


@dataclass
class HttpReceiver:
    """Posts each request once with Basic authentication, leaving retries to the next run.

    The endpoint may contain a ``{company_id}`` placeholder for receivers with per-company URLs.
    """

    endpoint: str
    username: str = field(repr=False)
    password: str = field(repr=False)
    timeout_seconds: float = 60
    handlers: Callable[[], list[urllib.request.BaseHandler]] = network_handlers
    _opener: urllib.request.OpenerDirector | None = field(
        default=None, init=False, repr=False
    )

    def __post_init__(self) -> None:
        parsed_url = urlsplit(self.endpoint)
        if (
            parsed_url.scheme not in ("http", "https")
            or not parsed_url.hostname
            or parsed_url.username
        ):
            raise ValueError(
                "The endpoint must be an http or https address without credentials"
            )

    def __call__(self, request: Request) -> Response:
        token = base64.b64encode(f"{self.username}:{self.password}".encode()).decode()
        url = self.endpoint.replace("{company_id}", str(request.company_id))
        http_request = urllib.request.Request(
            url, request.body.encode(), _build_headers(token), method="POST"
        )
        try:
            with self._connect().open(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return Response(
                    response.status, response.read().decode("utf-8-sig", "replace")
                )
        except (OSError, http.client.HTTPException) as error:
            # Raising would make Spark retry the task and resend every request it already sent.
            return Response(None, None, f"{type(error).__name__}: {error}")

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_opener": None}

    def _connect(self) -> urllib.request.OpenerDirector:
        """Return the opener, cached per task because loading the CA certificates is slow."""
        if self._opener is None:
            self._opener = urllib.request.OpenerDirector()
            for handler in self.handlers():
                self._opener.add_handler(handler)
        return self._opener


def describe_masked_request(endpoint: str | None) -> dict:
    """Describe a request to the endpoint, omitting the body and redacting potential secrets."""
    parsed_url = urlsplit(endpoint or "")
    masked_url = parsed_url._replace(
        netloc=parsed_url.netloc.rpartition("@")[2], query="", fragment=""
    )
    return {
        "method": "POST",
        "url": masked_url.geturl() or None,
        "headers": _build_headers("****"),
    }


def _build_headers(token: str) -> dict[str, str]:
    return {"Authorization": f"Basic {token}", "Content-Type": "application/json"}
