"""Incremental jobs on Structured Streaming.

The lake is read as a stream of landed files; each micro-batch applies the batch load against the
table built so far, inside `foreachBatch`, writing its rows to a partition of its own so a retried
batch replaces rather than repeats its output. Reports downstream are streaming aggregations over
the raw table with their state in the checkpoint. No watermark is set: late messages always count.
"""
