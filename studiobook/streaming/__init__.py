"""Structured Streaming versions of the incremental jobs.

The change feed and the spreadsheet folder are read as streams.  Each
micro-batch stores only what it adds, keyed by its batch id; a batch that is
replayed after a failure adds the same rows again, which the readers' merges
absorb, and the stream's checkpoint records which input was consumed.  Readers combine the
stored table with the batch outputs; ``compact_*`` functions fold them into a
new snapshot.
"""
