"""Structured Streaming jobs.

``jobs``: landing, stateful running counts, per-batch idempotent sinks,
windowed counts, event-time timers and failure runs on streams. ``text``:
watched folders of text files. ``sensors``: the sensor-line job with
quarantine and two output channels. ``state``: the per-key functions that
run in Python workers.
"""
