"""A debt-collection data lake on Apache Spark that builds clean tables, KPIs, reports and models from CSV extracts."""

__version__ = "0.1.0"
