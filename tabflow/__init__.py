"""tabflow: Spark-native tabular preparation and supervised learning.

Composable DataFrame operators for reading delimited exports, profiling
columns, filling gaps, trimming and capping outliers, encoding and scaling
features, reproducible splits, MLlib model fitting and evaluation, plus the
end-to-end campaign, listing-price and passenger-survival jobs built from them.

Every operator takes and returns DataFrames (or small fitted statistics), so
it composes with ``DataFrame.transform`` and runs unchanged on a cluster.
"""

__version__ = "0.1.0"
