"""claimlens: Spark-native analytics for large tables of insurance policies.

The package loads and profiles raw policy extracts, cleans the typed policy
table, measures where claims concentrate across the portfolio, and trains and
applies premium models.  Every operator is a function over Spark DataFrames so
that the same code runs on a laptop session and on a large cluster.

Layout:

* ``functions``  - column expressions (bands, ratios, conversions, folding)
* ``operators``  - DataFrame-to-DataFrame building blocks (validation,
  profiling, quantiles, imputation, statistics, sampling, models)
* ``plans``      - compositions of operators: portfolio reports, the cleaning
  recipe, the premium modelling workflow
* ``sources``    - table readers, CSV readers and writers, feed conversion
* ``streaming``  - Structured Streaming jobs over the raw feed and quotes
* ``jobs``       - one function per named job, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
