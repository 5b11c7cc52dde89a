"""riskforge: credit-risk feature engineering and scoring on Apache Spark.

The library turns relational lending histories (an applicant table plus six
one-to-many history tables) into one model-ready row per applicant, profiles
and cleans the tables, trains and evaluates binary classifiers with
``pyspark.ml``, and blends or votes over prediction files.

Subpackages
-----------
``sources``    reading tables with declared schemas, prediction folders, reports
``functions``  column expressions (ratios, flags, sentinels, scores)
``operators``  DataFrame operators: profiling, cleaning, encoding, rollups,
               ordered statistics, metrics, splits, ensembles
``plans``      the lending feature pipelines built from those operators
``ml``         model matrices, learners, evaluation, tuning, importance, voting
``streaming``  incremental feature maintenance and request scoring
``jobs``       ready-to-run jobs of ``(spark, tables_dir)`` that read the tables
"""

__all__ = ["sources", "functions", "operators", "plans", "ml", "streaming", "jobs"]
