"""Structured Streaming jobs.

Each job takes streaming DataFrames and an output folder, and returns a :class:`StreamJob`. No job
uses a watermark, because rows and duplicates may arrive arbitrarily late and must still be counted
exactly once. State therefore grows with the number of distinct ids and is stored on disk.
"""

from wattpath.streaming.job import StreamJob

__all__ = ["StreamJob"]
