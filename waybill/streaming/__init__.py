"""Structured Streaming jobs: the batch operators applied per micro-batch via ``foreachBatch``.

State lives in the stored tables and the ledger, not in streaming state
stores: late data is never dropped and nothing is
de-duplicated by first arrival, which watermarks and ``dropDuplicates``
would do.  Progress is kept in the stream checkpoint, and every
micro-batch is written idempotently (per-epoch folders for appends,
idempotent merges for upserts), so a micro-batch replayed after a crash
changes nothing.
"""
