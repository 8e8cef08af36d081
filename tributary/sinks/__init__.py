"""Writers: delimited records, single-file text, idempotent load batches and topic records."""
