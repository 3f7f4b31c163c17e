"""Data sources and storage: input tables, streams, the document store and link tables."""
