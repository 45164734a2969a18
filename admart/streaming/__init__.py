"""Structured Streaming jobs over delivered raw event files.

Every job reads the raw events as a file stream with the declared schema,
keeps its progress (and any state) in a checkpoint folder, and processes the
backlog with ``availableNow`` triggers, so the same code serves a continuous
deployment and a catch-up run.  Late copies are never dropped: no job uses a
watermark to discard data, because corrections may arrive weeks late.
"""
