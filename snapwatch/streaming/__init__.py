"""Structured Streaming forms of the alert, parameter and card progress jobs.

Each stream runs ``foreachBatch`` over a file stream of a stored table and
keeps its state as versioned tables written per micro-batch, so it can stop
and restart from its checkpoint, and so the published results after the
whole input equal the batch jobs over the same rows.
"""
from snapwatch.streaming.cards import emitted_progress, start_progress_stream
from snapwatch.streaming.commands import (
    emitted_replies, published_offsets, published_params, start_params_stream,
)

__all__ = [
     "emitted_progress", "start_progress_stream",
     "emitted_replies", "published_offsets", "published_params", "start_params_stream",
]
