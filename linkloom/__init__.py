"""A PySpark web search backend: crawl ingestion, link tables and page ranking."""

__version__ = "0.1.0"
