"""fleetscope: flight, airline and aircraft-registry analytics on Spark.

Every query is a lazy DataFrame-in, DataFrame-out function built from
Spark's own operators.  The ``*_job`` functions next to them take a
``SparkSession`` and a folder of tables and run the query end to end.
"""

__version__ = "0.1.0"
