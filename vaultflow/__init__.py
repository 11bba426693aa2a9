"""vaultflow: change-data-capture events into a historised Data Vault and retail marts, on Spark.

Modules:
  model       the retail source model (tables, keys, column kinds)
  session     session settings and the shared scratch folder
  sources     readers for the source dump and the change-message log, snapshot emitters, JDBC
  functions   column expressions: hash keys, epoch conversions, spend buckets
  operators   reusable DataFrame operators: decode, state rule, vault loaders, ranking, sketches
  plans       the named jobs, each a function of (spark, data folder) returning a DataFrame
  streaming   Structured Streaming versions of the load and the live marts
"""

__version__ = "0.1.0"
