"""Structured Streaming jobs. Records can arrive months late, so no job uses a watermark or drops late data."""
