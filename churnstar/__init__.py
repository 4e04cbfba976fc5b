"""churnstar: customer churn analytics on Spark.

The package cleans raw subscriber extracts, normalises them into validated
operational tables, builds a star-schema warehouse, applies change feeds with
audit trails, and trains, evaluates and applies churn classifiers, all as
Spark DataFrame jobs.

Layout:

* ``functions``  column expressions (text cleaning, calendar parts, formatting)
* ``sources``    readers and writers for the raw extract, JSON Lines and tables
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      the named jobs and reports, each taking (spark, folder)
* ``streaming``  Structured Streaming versions of scoring and change capture
"""

__version__ = "0.1.0"
