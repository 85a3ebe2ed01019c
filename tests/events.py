"""Build small web_events tables for tests from partial rows."""

from __future__ import annotations

from datetime import datetime, timezone

from journey_attribution.sources.tables import WEB_EVENTS_SCHEMA


def ts(text: str) -> datetime:
    """'2024-03-05 09:00' as a UTC timestamp."""
    return datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=timezone.utc)


def make_events(spark, rows: list[dict]):
    full = []
    for i, r in enumerate(rows):
        row = {f.name: None for f in WEB_EVENTS_SCHEMA.fields}
        row.update({"event_id": f"e{i}", "collector_tstamp": r.get("derived_tstamp") or ts("2024-01-01 00:00")})
        row.update(r)
        full.append(tuple(row[f.name] for f in WEB_EVENTS_SCHEMA.fields))
    return spark.createDataFrame(full, WEB_EVENTS_SCHEMA)
