"""canopy: classification jobs for tabular records and labelled images on Spark.

Reads exported CSV lines and photo stores into DataFrames; validates, samples,
splits and batches them reproducibly; decodes, resizes and augments images;
scores and trains dense networks, Boltzmann machines and regressions as data-parallel
Spark jobs; stores models as Parquet tables; and evaluates predictions with
aggregate queries.
"""

__version__ = "0.1.0"
