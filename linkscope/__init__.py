"""linkscope: contact-graph, web-log and keyed-table analytics on Spark DataFrames.

Every operator is a ``DataFrame -> DataFrame`` function (or a ``Column -> Column``
helper) built from Spark SQL expressions, so Catalyst can push filters into scans,
prune columns and plan partial aggregation.  The ``plans`` package composes the
operators into the jobs a telecom analytics team runs: contact edges and ranked
contact lists from call records, identifier extraction from HTTP logs, record
matching for case requests, digest dictionaries with keyed lookup, and log ingest.
"""

__version__ = "0.1.0"
