"""Change data capture on Spark: decode framed Avro topics, then maintain and query SCD Type 2 history tables."""

__version__ = "0.1.0"
