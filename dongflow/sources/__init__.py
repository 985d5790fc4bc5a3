"""Readers and writers: raw feeds, CSV folders, mixed encodings, ZIP archives."""

from dongflow.sources.feeds import FEED_TABLES, Feeds

__all__ = ["FEED_TABLES", "Feeds"]
