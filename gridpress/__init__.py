"""gridpress: spreadsheets to cell tables, HTML and PDF reports, and a
conversion ledger, as Spark jobs."""

__version__ = "0.1.0"
