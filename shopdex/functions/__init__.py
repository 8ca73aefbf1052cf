"""Column expressions for text, addresses, phones, URLs and markup. All of them run in the JVM."""

from pyspark.sql import Column

ColumnOrName = Column | str
