"""Jobs: end-to-end batch runs, dimension syncs and the named queries,
each a function of a Spark session and the folder holding the input
tables."""
