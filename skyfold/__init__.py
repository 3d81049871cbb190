"""skyfold: Spark-native feature engineering and model evaluation for tabular
binary classification.

The package is organised the way a Spark job is:

* ``sources``   – readers with explicit schemas, de-duplication of repeated
  deliveries, curated writes and upserts;
* ``functions`` – column expressions (key splitting, safe numeric parsing,
  threshold decisions, exact binomial tails);
* ``operators`` – DataFrame -> DataFrame building blocks (imputation,
  encoding, group statistics, density clustering, folds, metrics, threshold
  sweeps, significance tests, learners and cross-validation);
* ``plans``     – end-to-end jobs, one function ``job(spark, data_dir)`` per
  report, that read the passenger and score tables and return a DataFrame;
* ``streaming`` – Structured Streaming versions of the score-ingest jobs.
"""

__all__ = ["session"]
