"""An offline stub receiver that produces every outcome, based on a tax code's last character."""

from __future__ import annotations

import json

from fitsync.sync.receivers import Request, Response

REJECTED_SUFFIX = "3"
UNANSWERED_SUFFIX = "7"

_FAILURE_RESPONSES = (
    Response(500, "Internal Server Error"),
    Response(200, '{"saveResultList": [{"taxIdCode"'),
    Response(200, "{}"),
    None,
)


def stand_in_receiver(request: Request) -> Response:
    """Reject or omit tax codes based on their suffix, omit missing codes, and accept the rest."""
    tax_codes = [
        record["taxIdCode"] for record in json.loads(request.body)["employeeDataList"]
    ]
    results = [
        {"taxIdCode": code, "success": not code.endswith(REJECTED_SUFFIX)}
        for code in tax_codes
        if code and not code.endswith(UNANSWERED_SUFFIX)
    ]
    return Response(200, json.dumps({"saveResultList": results}))


def receiver_in_outage(request: Request) -> Response:
    """Delegate to the stub for one in four companies, and fail differently for each of the other three."""
    return _FAILURE_RESPONSES[
        request.company_id % len(_FAILURE_RESPONSES)
    ] or stand_in_receiver(request)
