"""Structured Streaming jobs: running token counts and running label counts."""

from quarry.streaming.counts import (label_counts, latest_snapshot, run_complete,
                                     socket_lines, token_counts)

__all__ = ["label_counts", "latest_snapshot", "run_complete", "socket_lines", "token_counts"]
