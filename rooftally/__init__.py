"""Spark jobs behind a property-listings site: loading, cleaning, search, pricing and dashboards."""

__version__ = "0.1.0"
