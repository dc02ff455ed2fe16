"""Structured Streaming jobs: continuous ingestion, keyed state, movement and
silence detection, lake tiers, alerts and periodic gold snapshots."""
