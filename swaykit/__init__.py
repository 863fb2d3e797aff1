"""swaykit: postural-sway (force-plate balance) study analytics on Apache Spark.

The package loads force-plate recordings and their trial manifest, checks a study
for missing trials and uneven cohorts, measures how far each subject's centre of
pressure (COP) travels, summarises sway by age quantile and trial condition, and
trains linear Young-versus-Old classifiers. Every step is a DataFrame operator, so
the same code runs on a laptop and on a cluster.

Layout:
  sources/    readers for the study tables and the Parquet study store
  functions/  reusable column expressions and distributed ranking helpers
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs that read a study folder and return a result
  streaming/  Structured Streaming versions of the load and its reports
"""

__version__ = "0.1.0"
