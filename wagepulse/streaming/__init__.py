"""Structured Streaming jobs over the landing zone."""

from wagepulse.streaming.current_snapshot import current_snapshots, track_current_snapshots
from wagepulse.streaming.fetch_acceptance import track_fetches, tracked_fetches

__all__ = ["current_snapshots", "track_current_snapshots", "track_fetches", "tracked_fetches"]
