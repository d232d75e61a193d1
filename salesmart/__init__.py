"""A Spark retail sales warehouse that builds a lake, star schema and reports from till files."""

__version__ = "0.1.0"
