"""Structured Streaming jobs.

Every job reads its input with a declared schema, keeps its read position and
state in its own checkpoint folder, and writes each micro-batch idempotently
(a replayed batch id overwrites its own output), so a stop and restart neither
skips nor repeats a message.
"""
