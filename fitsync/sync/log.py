"""Structured logging: one JSON object per event, with IDs and counts but no credentials or health data."""

import json
import logging

LOGGER = logging.getLogger("fitsync")


def log_event(event: str, level: int = logging.INFO, **fields: object) -> None:
    LOGGER.log(level, json.dumps({"event": event, **fields}, default=str))
