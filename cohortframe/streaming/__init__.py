"""Structured Streaming jobs: response ingestion, latest-entry tables and visit subtypes.

Each job reads its source with ``readStream`` and applies every micro-batch with
``foreachBatch`` to stored tables. Progress (source offsets and state) lives in the job's
checkpoint location, so a stopped job resumes where it stopped; every batch is applied
idempotently (an output keyed by batch id, or a keep-last merge), so a batch replayed after
a failure leaves the same result. No watermark drops late rows: a correction entered years
after its visit still updates its key.
"""
