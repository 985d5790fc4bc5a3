"""Incremental ingestion of the fact feeds with Structured Streaming."""

from dongflow.streaming.ingest import start_people_ingest, start_subway_ingest

__all__ = ["start_people_ingest", "start_subway_ingest"]
