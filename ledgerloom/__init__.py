"""Spark-native building blocks for credit-application change logs.

The library keeps the latest version of each record in change-log tables,
joins related logs and code lookups into a wide, hour-partitioned fact table,
rebuilds only the partitions that newly committed data touches, records each
load in a ledger, and ingests delimited and JSON application messages from
topics or landed files.

Everything is expressed with the DataFrame, SQL and Structured Streaming APIs
so that Catalyst plans the work and Spark distributes it.
"""

__version__ = "0.1.0"
