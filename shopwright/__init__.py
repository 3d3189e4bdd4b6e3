"""Retail batch analytics on Spark.

Daily drops of orders, customer snapshots and clickstream events are cleansed into
date-partitioned silver tables, staged, modelled into a star schema with Type 2
customer history and point-in-time order attribution, summarised into daily KPIs,
and verified by declarative data-quality checks.

Subpackages:

- ``sources``: raw schemas, readers of the landing zone and of stored tables, writers
  of landed files, silver tables and warehouse exports.
- ``functions``: column expressions (timestamp parsing, page classification,
  bounded strings, money casts, surrogate keys, exact cent rounding).
- ``operators``: reusable DataFrame operators (total-order dedup, Type 2 intervals,
  point-in-time join, quality checks, sketches, sessionization, graph components).
- ``plans``: the retail models and reports built from those operators.
- ``streaming``: Structured Streaming ingest and stateful jobs over landed drops.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
