"""tarmac: Spark-native cleaning, profiling and regression for scheduled-flight tables.

The library is a set of plain DataFrame and Column functions plus a few
end-to-end jobs built from them:

* ``tarmac.functions``  column expressions: clocks, calendar, features, metrics
* ``tarmac.sources``    readers and writers: tables, CSV (plain or bzip2),
  uploaded CSV lines, category dictionaries, prediction stores
* ``tarmac.operators``  table operators: cleaning, joins, profiling, statistics
* ``tarmac.modeling``   the fitted feature pipeline, MLlib training and scoring
* ``tarmac.plans``      one function per named query, ``(spark, tables_dir)``
* ``tarmac.streaming``  Structured Streaming jobs over arriving files
"""

__version__ = "0.1.1"
