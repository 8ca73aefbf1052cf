"""Data sources and sinks: landed tables, run directories, stored tables, CSV and JDBC."""
