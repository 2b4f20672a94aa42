"""Invoice enrichment and sales reporting on Spark.

Invoices arrive as JSON files, the product catalogue as rows polled from a
table and seller updates as SOAP/XML request bodies.  Each invoice is
enriched with the product and seller versions that had arrived when the
invoice arrived, wrapped in a PROCESSED or ERROR envelope, flattened into a
results table and summarised by seller city and by salesperson and country.
Lineage events and ingest/log monitoring are ordinary tables as well.

Every operator is a plain ``DataFrame -> DataFrame`` function, so batch and
streaming jobs share the same code.
"""

__version__ = "0.1.0"
