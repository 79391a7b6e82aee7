"""Settings for a scheduled sync, loaded from environment variables and an optional secrets file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from pathlib import Path

from fitsync.sync.receivers import HttpReceiver

ENV_PREFIX = "FITSYNC_"
SECRETS_FILE = f"{ENV_PREFIX}SECRETS_FILE"
RECEIVER_LOGIN_SETTINGS = ("endpoint", "username", "password")

_VALIDATION_PATTERNS = {
    "connections": "[1-9][0-9]*",
    "dry_run": "true|1|false|0",
    "log_level": "debug|info|warning|error",
}


class SettingsError(ValueError):
    """A setting is missing or cannot be read."""


@dataclass(frozen=True)
class Settings:
    """Sync settings. Each field is read from the environment variable ``FITSYNC_<FIELD>``.

    Attributes:
        source: Source table location: a Parquet directory, ``staged:<folder>`` or a ``jdbc:`` URL.
        store: Directory for audit exports, snapshots and state.
        company_id: Id of the company to sync, or ``all``.
        endpoint: URL of the receiver.
        connections: Maximum number of concurrent requests to the receiver.
    """

    source: str | None = field(default=None, repr=False)
    store: str | None = None
    company_id: str | None = None
    endpoint: str | None = field(default=None, repr=False)
    username: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    database_user: str | None = field(default=None, repr=False)
    database_password: str | None = field(default=None, repr=False)
    connections: int = 8
    dry_run: bool = False
    log_level: str = "INFO"

    @classmethod
    def from_environment(cls, environment: Mapping[str, str] = os.environ) -> Settings:
        """Load settings, with defaults from the JSON file at ``FITSYNC_SECRETS_FILE`` if set."""
        env_vars = {**_read_secrets(environment.get(SECRETS_FILE)), **environment}
        raw_values = {
            setting.name: env_vars.get(env_var_name(setting.name))
            for setting in fields(cls)
        }
        provided = {
            name: str(value)
            for name, value in raw_values.items()
            if value not in (None, "")
        }
        for name, pattern in _VALIDATION_PATTERNS.items():
            if name in provided and not re.fullmatch(
                pattern, provided[name], re.IGNORECASE
            ):
                raise SettingsError(f"{env_var_name(name)} must match {pattern}")
        parsed = {
            "connections": int(provided.get("connections", cls.connections)),
            "dry_run": provided.get("dry_run", "").lower() in ("true", "1"),
        }
        return cls(**provided | parsed)

    def require(self, *names: str) -> None:
        missing = [env_var_name(name) for name in names if not getattr(self, name)]
        if missing:
            raise SettingsError(f"These settings are needed: {', '.join(missing)}")

    def company(self) -> int | None:
        return (
            None
            if self.company_id in (None, "all")
            else parse_company_id(self.company_id)
        )

    def http_receiver(self) -> HttpReceiver:
        self.require(*RECEIVER_LOGIN_SETTINGS)
        try:
            return HttpReceiver(self.endpoint, self.username, self.password)
        except ValueError as error:
            raise SettingsError(f"{env_var_name('endpoint')}: {error}") from error

    def database_options(self) -> dict[str, str]:
        credentials = {"user": self.database_user, "password": self.database_password}
        return {name: value for name, value in credentials.items() if value}


def parse_company_id(value: str | int) -> int:
    if not re.fullmatch(r"\s*[+-]?[0-9]{1,18}\s*", str(value)):
        raise SettingsError(f"The company id must be a whole number, not {value!r}")
    return int(value)


def env_var_name(name: str) -> str:
    return ENV_PREFIX + name.upper()


def _read_secrets(path: str | None) -> dict:
    try:
        return {**json.loads(Path(path).read_bytes())} if path else {}
    except (OSError, TypeError, ValueError):
        # Suppress exception chaining because the original error could leak the file's contents.
        raise SettingsError(
            f"{SECRETS_FILE} must name a file with one JSON object"
        ) from None
