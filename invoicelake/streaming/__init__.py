"""Structured Streaming jobs.  Each reads its feeds with ``readStream``,
keeps its state in a checkpoint, and writes through ``foreachBatch`` into
tables partitioned by batch id, so a replayed micro-batch overwrites its own
output instead of appending it twice."""
