"""starmart: build and report on a dimensional sales warehouse with PySpark.

The library turns raw order-system feeds into a star schema (calendar, payment
methods, type-1 stores, type-3 products, type-2 customers and sales facts),
checks data quality on the way, and reports on the result with rollups, cubes,
grouping sets, rankings, running totals, growth, shares and anomaly scores.
Every step is a DataFrame function, planned and run by Spark.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
