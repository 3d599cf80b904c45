"""salesmart: an incremental sales warehouse built on Spark DataFrames.

Customer, product and order-line records land as raw text, are typed,
validated and upserted into curated tables, flow as change sets into two
dimensions with surrogate keys and soft deletes, and feed three stored
aggregate facts. Every step is a DataFrame transformation or a Structured
Streaming query, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
