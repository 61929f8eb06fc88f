"""Structured Streaming jobs that update their output incrementally as posts arrive.

Each takes a streaming DataFrame and an output directory, and returns a `StreamJob` to start. No job sets a
watermark, so late data is never dropped. Every job can be safely stopped and restarted at any point.
"""
