"""Builders for small test extracts. All names, URLs and tokens are synthetic."""

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perigee.sources.extracts import SCHEMAS, extract_path

TOKEN = "made-up-token"


def epoch_millis(timestamp: str) -> int:
    """Convert an ISO timestamp in UTC to epoch milliseconds."""
    return (datetime.fromisoformat(timestamp) - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )


def approach(
    timestamp: str | None, velocity: object = "1.0", distance: object = "2.0"
) -> dict:
    """Build an approach in the format used by the feed and the approach records."""
    return {
        "close_approach_date": timestamp and timestamp[:10],
        "epoch_date_close_approach": timestamp and epoch_millis(timestamp),
        "relative_velocity": {
            "kilometers_per_second": "0.5",
            "kilometers_per_hour": velocity,
        },
        "miss_distance": {"lunar": "0.25", "kilometers": distance},
        "orbiting_body": "Earth",
    }


def entry(asteroid_id: object, *approaches: dict) -> dict:
    """Build a feed entry for an asteroid."""
    return {
        "neo_reference_id": asteroid_id,
        "name": "n",
        "close_approach_data": list(approaches),
    }


def feed_body(*entries: dict) -> dict:
    """Build a feed response body with all entries under a single date key."""
    return {
        "element_count": len(entries),
        "near_earth_objects": {"2024-01-01": list(entries)},
    }


def description(
    asteroid_id: object,
    name: str | None = "n",
    magnitude: float | None = 20.0,
    diameters: Sequence[float | None] = (0.25, 0.75),
    bodies: Sequence[str | None] = ("Earth",),
) -> dict:
    """Build an asteroid description in the format used by lookups and the asteroid records."""
    diameter_range = dict(
        zip(("estimated_diameter_min", "estimated_diameter_max"), diameters)
    )
    return {
        "neo_reference_id": asteroid_id,
        "name": name,
        "catalog_url": "https://catalog.invalid",
        "is_potentially_hazardous_asteroid": False,
        "absolute_magnitude_h": magnitude,
        "estimated_diameter": {"kilometers": diameter_range, "meters": diameter_range},
        "close_approach_data": [{"orbiting_body": body} for body in bodies],
    }


def response(
    response_id: int,
    batch_date: date,
    body: dict | str | None,
    status: int | None = 200,
) -> dict:
    """Build a landed feed or lookup response."""
    return {
        "response_id": response_id,
        "extraction_date": batch_date,
        "requested_id": (
            str(body.get("neo_reference_id")) if isinstance(body, dict) else "0"
        ),
        "fetched_at": datetime.combine(batch_date, time(20)),
        "request_url": f"https://service.invalid/v1?api_key={TOKEN}&page={response_id}",
        "status": status,
        "content_type": "application/json",
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def to_arrow(extract: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with an extract's schema. Missing fields are null; extras are ignored."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[extract]))
    )


def write_extracts(folder: Path | str, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named extract under `folder`, and return the folder path."""
    for name, rows in tables.items():
        extract_dir = Path(extract_path(str(folder), name))
        extract_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(to_arrow(name, rows), extract_dir / f"{uuid.uuid4()}.parquet")
    return str(folder)
