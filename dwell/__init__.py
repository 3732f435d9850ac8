"""Service-time analytics on Spark.

Turns delivery records into per-stop service gaps (the minutes between consecutive
completions on a route), cleans and trims them, splits them chronologically, adds
hierarchical mean-target features, trains and evaluates a boosted-tree regressor with
MLlib, and publishes versioned model bundles that batch scoring jobs load again.

Every step is a ``DataFrame -> DataFrame`` function; ``dwell.jobs`` binds them to tables.
"""

__version__ = "0.1.0"
