"""Streaming jobs that ingest files from landing folders.

Trips and readings can arrive weeks late, and duplicates later still, so no watermark would be safe and Spark's
state store would grow without bound. These streams avoid the state store: each micro-batch is either deduplicated
against the months it affects in the target table, or appended as a partial result and later merged into aggregates.
"""
