"""Ready-made jobs: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the landed tables (order_feed, customer_feed,
product_feed, key_removals, feed_lines) as Parquet.
"""
