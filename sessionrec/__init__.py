"""Session analytics and next-item recommendation on Spark.

From a log of clicks, cart additions and orders: profile sessions and items,
build co-visitation and item-kNN models, generate and label candidates,
compute ranker features, train rankers and score recommendation lists by
weighted recall. Every step is a DataFrame operator; :mod:`sessionrec.jobs`
holds runnable jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"
