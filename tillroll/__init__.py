"""Retail order-line analytics on Spark.

The package turns delivered order-line extracts into a validated raw zone, a
cleaned and deduplicated set of order lines, a star schema (four dimensions and
one fact) and the dashboard reports that sit on top of it.  Every step is a
DataFrame-to-DataFrame function, so Catalyst plans the work and the same code
runs on a laptop or a cluster.

Layout:

* ``functions``  column expressions (null tokens, parsing, rounding, ratios)
* ``sources``    readers for the extract, the delivery log and the warehouse
* ``sinks``      raw-zone, warehouse and JDBC writers
* ``operators``  validation, cleaning, keys, star building, audits, reports
* ``plans``      named queries and jobs over a folder of tables
* ``streaming``  incremental landing, deduplication and running totals
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
