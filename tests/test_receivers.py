"""Test the HTTP client at the byte level using an in-process fake socket."""

import base64
import http.client
import io
import urllib.request

import pytest

from fitsync.sync.receivers import (
    HttpReceiver,
    Request,
    Response,
    describe_masked_request,
)

# Dummy credentials for testing.
USERNAME, PASSWORD = "someone", "not-a-secret-è"


class FakeSocket:
    """Socket test double that records sent bytes and returns a canned response."""

    def __init__(self, reply: bytes | Exception):
        self.reply, self.sent = reply, b""

    def sendall(self, data: bytes) -> None:
        self.sent += data

    def makefile(self, _mode):
        if isinstance(self.reply, Exception):
            raise self.reply
        return io.BytesIO(self.reply)

    def close(self) -> None:
        pass


def make_receiver(fake_socket: FakeSocket) -> HttpReceiver:
    class FakeConnection(http.client.HTTPConnection):
        def connect(self):
            self.sock = fake_socket

    class FakeHandler(urllib.request.HTTPHandler):
        def http_open(self, request):
            return self.do_open(FakeConnection, request)

    endpoint = "http://receiver.invalid/in/{company_id}"
    return HttpReceiver(endpoint, USERNAME, PASSWORD, handlers=lambda: [FakeHandler()])


def test_sends_json_post_with_basic_auth():
    fake_socket = FakeSocket("HTTP/1.1 201 Created\r\n\r\n{}è".encode())
    assert make_receiver(fake_socket)(Request(7, '{"a":"è"}')) == Response(201, "{}è")
    head, _, body = fake_socket.sent.decode().partition("\r\n\r\n")
    token = base64.b64encode(f"{USERNAME}:{PASSWORD}".encode()).decode()
    assert body == '{"a":"è"}'
    assert set(head.split("\r\n")) >= {
        "POST /in/7 HTTP/1.1",
        f"Authorization: Basic {token}",
        "Content-Type: application/json",
        "Content-Length: 10",
    }


@pytest.mark.parametrize("status", [302, 401, 503])
def test_non_2xx_status_is_returned_without_retry_or_redirect(status):
    fake_socket = FakeSocket(
        f"HTTP/1.1 {status} No\r\nLocation: http://other.invalid/\r\n\r\nwhy".encode()
    )
    assert make_receiver(fake_socket)(Request(1, "{}")) == Response(status, "why")
    assert fake_socket.sent.count(b" HTTP/1.1\r\n") == 1


@pytest.mark.parametrize(
    "reply",
    [
        TimeoutError("slow"),
        b"",
        b"junk",
        b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\n{",
    ],
)
def test_connection_failure_returns_error_response_without_status(reply):
    response = make_receiver(FakeSocket(reply))(Request(1, "{}"))
    assert (response.status_code, response.body) == (None, None) and response.error


@pytest.mark.parametrize(
    "endpoint", ["file:///etc/hosts", "receiver", "https://a:b@host.invalid"]
)
def test_rejects_non_http_endpoints_and_embedded_credentials(endpoint):
    with pytest.raises(ValueError, match="endpoint"):
        HttpReceiver(endpoint, USERNAME, PASSWORD)


def test_credentials_are_redacted():
    url = f"https://{USERNAME}:{PASSWORD}@receiver.invalid/in?key={PASSWORD}"
    output = f"{make_receiver(FakeSocket(b''))!r} {describe_masked_request(url)}"
    assert "https://receiver.invalid/in" in output
    assert USERNAME not in output and PASSWORD not in output
