"""Lazy building blocks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from invoicelake.operators.enrich import (FILE_KEY, Lookups, build_lookups, invoices_with_id, item_enrichment,
                                          item_rows)
from invoicelake.operators.envelopes import envelopes
from invoicelake.operators.invoices import parse_invoices
from invoicelake.session import configure
from invoicelake.sources.invoice_files import invoice_files, listed_invoices, read_invoice_files
from invoicelake.tables import INVOICE_FILES, PRODUCTS, SELLER_MESSAGES, read_table

# 2026-04-01T00:00:00Z: the processing time stamped on envelopes when a job
# is not given its own clock, so repeated runs give identical rows.
DEFAULT_CLOCK_MS = 1_775_001_600_000
DEFAULT_RUN_ID = "run-0001"


def parsed_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return parse_invoices(read_invoice_files(spark, tables_dir))


def lookups(spark: SparkSession, tables_dir: str, as_of: bool = True) -> Lookups:
    return build_lookups(read_table(spark, tables_dir, PRODUCTS),
                         read_table(spark, tables_dir, SELLER_MESSAGES), as_of)


def envelope_frame(spark: SparkSession, tables_dir: str, clock_ms: int = DEFAULT_CLOCK_MS,
                   as_of: bool = True, with_items: bool = True, with_document: bool = True) -> DataFrame:
    """Envelopes of every readable invoice file, enriched as of arrival (or
    against the latest tables with ``as_of=False``).

    With neither items nor document, as most reports need it, only a few short columns of an invoice are left.  Repeated
    listing rows are then removed after that, so no invoice text is shuffled, and ``content`` is not returned.
    That needs a seller table that can be broadcast; a larger one is looked up by file key, once for each file."""
    look = lookups(spark, tables_dir, as_of)
    if with_items or with_document:
        return envelopes(parsed_invoices(spark, tables_dir), look, clock_ms, with_items=with_items, with_document=with_document)
    configure(spark)
    once_listed = look.seller_bytes > look.broadcast_bytes
    listing = read_table(spark, tables_dir, INVOICE_FILES)
    files = invoice_files(listing) if once_listed else listed_invoices(listing)
    env = envelopes(parse_invoices(files), look, clock_ms, with_items=False, with_document=False).drop("content")
    return env if once_listed else env.dropDuplicates(FILE_KEY)


class Flow:
    """The shared inputs of one query: readable invoices and the lookup
    tables, each built at most once.  The branches of a query (item details
    and results rows, as-of and latest lookups) all start from the same
    de-duplication shuffle, which Spark runs once and reuses, so they meet
    again by file key without shuffling the documents."""

    def __init__(self, spark: SparkSession, tables_dir: str, clock_ms: int = DEFAULT_CLOCK_MS):
        self.spark, self.tables_dir, self.clock_ms = spark, tables_dir, clock_ms
        self._readable = None
        self._lookups: dict[bool, Lookups] = {}

    @property
    def readable(self) -> DataFrame:
        if self._readable is None:
            self._readable = parsed_invoices(self.spark, self.tables_dir).where("readable")
        return self._readable

    def lookups(self, as_of: bool = True) -> Lookups:
        if as_of not in self._lookups:
            self._lookups[as_of] = lookups(self.spark, self.tables_dir, as_of)
        return self._lookups[as_of]

    def envelopes(self, as_of: bool = True, with_items: bool = True, with_document: bool = True) -> DataFrame:
        return envelopes(self.readable, self.lookups(as_of), self.clock_ms, with_items=with_items,
                         with_document=with_document)

    def invoices(self) -> DataFrame:
        """Readable files whose root is an object with ``invoiceId``."""
        return invoices_with_id(self.readable)

    def items(self, as_of: bool = True) -> DataFrame:
        """Enriched item rows (see ``item_enrichment``)."""
        return item_enrichment(item_rows(self.invoices()), self.lookups(as_of))
