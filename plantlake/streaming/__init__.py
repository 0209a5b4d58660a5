"""Structured Streaming versions of the jobs.

Each stream reads a capture table with its fixed schema and processes every
micro-batch with ``foreachBatch``, reusing the batch operators.  State that
must survive micro-batches (ring cursors, last emitted values, open sampling
buckets) is a small Parquet table per version under the job folder; a
micro-batch reads the latest version before it and writes its own, and every
output of batch ``b`` goes to a folder named for ``b``.  A replayed batch
therefore reads the same state and overwrites the same folders, so a stop
and restart from the checkpoint neither loses nor repeats rows.
"""
