"""Job entry points.

Every job takes a SparkSession and ``data_dir``, the directory of landed input tables, and returns
a DataFrame. Jobs that write output also take ``out_dir``; see ``shopdex.sources.runs`` for the
output layout and how an interrupted run is resumed.
"""
