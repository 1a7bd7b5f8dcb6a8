"""Deployment settings and TOML configuration loading."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from pathlib import Path

from perigee.sources.client import Endpoint, Service
from perigee.sources.fields import DEFAULT_BODY_FORMAT, BodyFormat

RETENTION_DAYS = 7
WINDOWS_PER_PASS = 26


@dataclass(frozen=True)
class Settings:
    """Storage paths, run date and options for a pipeline run.

    `landing` holds the raw responses, and `control` holds the run log and streaming checkpoints.
    If `service` is set, responses are fetched before loading; otherwise they must already be in
    the landing zone. A lake without a cursor starts at `first_window`, falling back to `run_date`.

    A backlog is loaded `windows_per_pass` windows at a time. This limits both the decoded responses
    held by executors and the work lost on interruption. `spark` overrides the session defaults.
    """

    landing: str
    bronze: str
    silver: str
    gold: str
    control: str
    run_date: date
    first_window: date | None = None
    manifest: str | None = None
    bodies: BodyFormat = DEFAULT_BODY_FORMAT
    windows_per_pass: int = WINDOWS_PER_PASS
    retention_days: int = RETENTION_DAYS
    service: Service | None = None
    spark: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.windows_per_pass < 1 or self.retention_days < 0:
            raise ValueError(
                "windows_per_pass must be at least 1, and retention_days at least 0"
            )

    @classmethod
    def under(cls, root: str, landing: str, run_date: date, **options) -> "Settings":
        """Create settings with the bronze, silver, gold and control directories under `root`."""
        paths = {
            name: f"{root}/{name}" for name in ("bronze", "silver", "gold", "control")
        }
        return cls(landing=landing, run_date=run_date, **paths, **options)

    @property
    def stages(self) -> dict[str, str]:
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}


def load_settings(path: str) -> Settings:
    """Read a file like `perigee.example.toml`. The run date defaults to today in UTC."""
    sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    return Settings(
        **sections["folders"],
        **{"run_date": datetime.now(UTC).date()} | sections.get("load", {}),
        bodies=BodyFormat(**sections.get("bodies", {})),
        service=_service(sections["service"]) if "service" in sections else None,
        spark=sections.get("spark", {}),
    )


def _service(section: Mapping) -> Service:
    endpoints = {
        key: Endpoint(**value)
        for key, value in section.items()
        if isinstance(value, dict)
    }
    return Service(**{**section, **endpoints})
