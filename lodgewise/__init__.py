"""Lodging-booking analytics on Spark.

Reports over properties, customers and bookings; declared data-quality rules
run as distributed checks; CSV landing, typing and all-or-nothing incremental
loads with an audit trail; and a streaming loader for files as they land.
"""

__version__ = "0.1.0"
