"""Fake receivers and row builders for the sync tests."""

import json
from pathlib import Path

from fitsync.sync.receivers import Response
from tests.support import wait_until


def sent_codes(request) -> list:
    return [
        record["taxIdCode"] for record in json.loads(request.body)["employeeDataList"]
    ]


def answer(*outcomes) -> Response:
    results = [{"taxIdCode": code, "success": success} for code, success in outcomes]
    return Response(200, json.dumps({"saveResultList": results}))


def accept_all(request) -> Response:
    return answer(*[(code, True) for code in sent_codes(request)])


def never_called(request) -> Response:
    raise AssertionError("Nothing should have been sent")


def person(code, company=1, **fields) -> dict:
    return {"company_id": company, "fiscal_code": code, "last_name": code} | fields


def collect_by_company(df, *columns) -> dict:
    return {
        row[0]: tuple(row)[1:] for row in df.select("company_id", *columns).collect()
    }


class BlockingReceiver:
    """A receiver that blocks until its ``with`` block exits, then accepts all records."""

    def __init__(self, folder: Path):
        self._signal = folder / "released"

    def __call__(self, request) -> Response:
        wait_until(self._signal.exists)
        return accept_all(request)

    def __enter__(self) -> None:
        pass

    def __exit__(self, *_) -> None:
        self._signal.touch()


class RecordingReceiver:
    """A receiver that logs each request's tax codes to a file, then delegates to another receiver."""

    def __init__(self, folder: Path, receiver=accept_all):
        self._file = folder / "posts"
        self._receiver = receiver
        self._file.touch()

    def __call__(self, request) -> Response:
        with open(self._file, "a") as log_file:
            log_file.write(json.dumps(sent_codes(request)) + "\n")
        return self._receiver(request)

    @property
    def codes(self) -> list:
        return [
            code
            for line in self._file.read_text().splitlines()
            for code in json.loads(line)
        ]
