"""Structured Streaming jobs that incrementally update warehouse tables.

Corrections can arrive months late and must still be applied, so no job uses a watermark: state is kept on disk
instead of being evicted. Every job writes each micro-batch exactly once, even across restarts.
"""
