"""A Spark payment lakehouse: builds validated tables and analytics from transfer and card feeds."""

__version__ = "0.1.0"
