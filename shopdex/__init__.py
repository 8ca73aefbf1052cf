"""Build and enrich a directory of licensed shops with Spark.

``shopdex.plans`` contains the runnable jobs. The other packages provide the DataFrame transforms
and column expressions that the jobs use.
"""

__version__ = "0.1.0"
