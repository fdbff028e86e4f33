"""Structured Streaming: log tailing, spooled-file ingest and incremental
versions of the batch jobs over tables read as streams."""
