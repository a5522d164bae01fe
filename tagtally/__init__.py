"""tagtally: Spark-native analytics over catalogues of rated, tagged titles and
the watch-list update feeds that describe how users rate and follow them.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own column functions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
