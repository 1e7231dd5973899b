"""minelab: Spark-native batch and streaming jobs for three kinds of data work.

* Web access-log mining: tolerant parsing of Common Log Format lines, daily and
  weekday traffic, most and least requested files, hosts, ingestion into a typed
  table partitioned by date.
* Recommendation: validated ratings and tags, repeatable folds, activity cohorts,
  explicit-feedback ALS scored per cohort, k-means on item factors and tag
  profiles of the largest clusters.
* Classification: label-and-feature loading, cross-validated tuning of logistic
  regression, a multilayer perceptron and a random forest, refits and metrics.

Every operator is a plain function over DataFrames built from built-in Spark SQL
expressions and Spark ML, so Catalyst plans, prunes and distributes the work.
Job functions in :mod:`minelab.plans` take ``(spark, data_dir)`` and read the
tables named in :mod:`minelab.sources.tables` from ``data_dir``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
