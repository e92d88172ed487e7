"""Structured Streaming versions of the ingest and count jobs.

Line records (or raw files, or result records) are read as a stream from the
table folders.  Repeated deliveries are removed with a streaming
``dropDuplicates`` on the record key; the key set lives in the state store, so a
copy is recognised however late it arrives.  Counts are merged per micro-batch:
each batch's partial counts are written to ``<table>/batch_id=<n>`` with
overwrite, so replaying a batch after a restart rewrites the same folder and
nothing is counted twice.  Every few batches the log is folded into a table with one
row per key; readers add the batches logged since.
"""
