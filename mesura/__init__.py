"""mesura: table profiling, preparation and model selection on Apache Spark.

Every operator takes and returns a Spark DataFrame.  Whole-column figures are
computed in one distributed aggregate per table, per-value figures through
pre-aggregated value counts, and models through Spark MLlib or distributed
nearest-neighbour search.  Only bounded things (statistics, vocabularies,
fitted parameters, scores) ever reach the Spark driver.
"""

__version__ = "0.1.0"
