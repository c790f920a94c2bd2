"""Streaming jobs: typed quotes, windowed means and hourly line archives."""

__all__ = [
]
