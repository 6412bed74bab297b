"""shelfwise: Spark jobs that prepare and audit a marketplace seller's order, sale and stock data.

The package turns raw API feeds (one JSON payload per record) into typed, deduplicated staging
tables with the unit cost in force attached, and scores staging tables for completeness,
uniqueness, schema conformance and logical validity.  Every operator is a DataFrame -> DataFrame
function built from Spark's own expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
