"""keyrelay: reshape and audit semi-structured case-management tables with Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` (reading, writing and publishing tables), ``plans``
(jobs over a folder of tables) and ``streaming`` (the same work on streams).
"""

__version__ = "0.1.0"
