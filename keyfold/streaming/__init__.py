"""Structured Streaming loads: delivered files merged into the target as they land, and
running counts for load monitoring.  Progress lives in the stream's checkpoint folder,
so a restarted stream resumes after the last committed micro-batch."""
