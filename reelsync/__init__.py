"""reelsync: keep a movie document collection and a SQL warehouse in step with Spark.

The library loads nested documents into flat warehouse tables, replicates
their change feed with Structured Streaming, derives location insights by
joining with a public film-locations listing, writes those insights back onto
the documents, and trains a rating regression on the flattened documents.

Every step is a DataFrame -> DataFrame function or a thin reader/writer, so
the same logic serves batch and streaming input and Catalyst plans the work.
"""

__version__ = "0.1.0"
