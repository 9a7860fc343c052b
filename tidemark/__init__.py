"""tidemark: Spark-native analytics for a logistics support mailbox.

The package loads landed mailbox pages into a deduplicated email table,
derives one response time per conversation thread, reports volume, response
rate and response time by folder and day, and triages unread Inbox mail in
bulk (classify, extract a shipment id, look it up in a reference sheet, then
reply or forward).  Every operator is a DataFrame-in, DataFrame-out function;
jobs that write tables live in ``tidemark.plans`` and ``tidemark.streaming``.
"""

__version__ = "0.1.0"
