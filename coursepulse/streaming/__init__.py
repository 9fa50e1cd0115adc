"""Structured Streaming jobs that incrementally update the tables of a ``Store``.

Corrections can arrive weeks late and must still be applied, so no job uses a watermark. Results do
not depend on arrival order or batching, and a stopped job resumes without losing or duplicating
rows. Every job returns its running query.
"""
