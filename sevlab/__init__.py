"""sevlab: a Spark-native severity classifier for road-accident reports.

The library takes raw, messy accident reports (Parquet tables or delivered CSV
records) through cleaning, group-wise imputation, deduplication, reproducible
sampling and splitting, feature engineering, model training and tuning, and
evaluation.  Every step is a DataFrame transformation or an MLlib job, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.3.0"
