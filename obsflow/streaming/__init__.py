"""Structured Streaming versions of the landing and refinement jobs.

Streams read landed tables as file sources, keep their progress in a
checkpoint folder and resume from it after a stop.  Append-only results use
Spark's file sink, which commits each micro-batch exactly once.  Results
that are revised as data arrives (current values, yearly means, hourly
counts, alerts) are tables with one row per key, into which
:mod:`obsflow.streaming.sinks` merges each micro-batch.
"""
