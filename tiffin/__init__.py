"""tiffin: a Spark-native warehouse and reporting library for food-delivery orders.

Weekly extract files of orders and deliveries are staged, appended to a wide
master table, normalised into customer and restaurant dimensions and order and
delivery facts, and reported on: revenue, growth, cancellations, ratings,
courier workload and regional performance.

Every operation is a function from DataFrames to DataFrames so that Catalyst
can optimise the whole plan; only :mod:`tiffin.warehouse` writes.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
