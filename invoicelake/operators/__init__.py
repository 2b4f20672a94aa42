"""DataFrame operators of the invoice flow, the lookups, reports, lineage
and monitoring.  Each takes and returns DataFrames and works unchanged on
streaming frames where Spark allows it."""
