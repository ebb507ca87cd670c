"""Accounts-payable analytics on Spark.

Each job exposes a DataFrame transformation and a ``run_<job>`` entry point that takes a
SparkSession and the directory containing the input tables.
"""

__version__ = "0.1.0"
