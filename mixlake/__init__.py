"""Order, delivery and customer analytics for a ready-mix concrete business, on Apache Spark."""

__version__ = "0.1.0"
