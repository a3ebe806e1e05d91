"""shelfwise: collaborative filtering for book-rating data on Spark.

The library cleans raw rating dumps, makes reproducible train/test splits
and cross-validation folds, computes item and reader similarities, predicts
ratings with neighbourhood and latent-factor models, and compares the
models by cross-validated and holdout error.  Every step is a DataFrame
job; models and metrics are stored as Parquet tables.

Sub-packages:

* ``sources``   - reading the rating tables, ZIP dumps and CSV files,
                  storing curated data, metrics and model versions.
* ``functions`` - column expressions shared by the jobs (CSV field
                  splitting, flag parsing, error metrics).
* ``operators`` - the DataFrame operators: cleaning, audits, sketches,
                  splitting, similarities, predictors and evaluation.
* ``plans``     - whole jobs: one function per report or pipeline,
                  taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest, counting,
                  cleaning and scoring jobs.
"""

__version__ = "0.1.0"
