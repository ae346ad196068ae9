"""Flow analytics on Spark.

Operators that prepare network-flow tables for intrusion-detection training,
profile and rebalance their classes, train and evaluate classifiers, score
flows in bulk or as a stream, and turn collected scan observations into recon
reports.  Every operator takes and returns Spark DataFrames; the query
functions in ``flowsentry.plans`` read whole tables from a data folder.
"""

__all__ = ["session"]
