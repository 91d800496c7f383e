"""Gearbox condition monitoring for turbine fleets, built on Apache Spark.

``functions`` provides column expressions, ``operators`` and ``ml`` provide DataFrame
transformations and models, ``sources`` reads and writes tables, ``streaming`` processes the live
feed, and ``plans`` composes them into jobs that run on a directory of tables.
"""

__version__ = "0.1.0"
