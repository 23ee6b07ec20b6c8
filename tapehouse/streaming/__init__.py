"""Structured Streaming jobs over the landed market feed, order socket events and broker responses.

Messages and their replays can arrive arbitrarily late, so jobs that store market data never drop
rows behind a watermark. These jobs keep their state in Parquet tables and process each micro-batch
with the regular batch operators. This spreads a high-volume symbol across tasks just as in a batch
job, which state keyed by symbol could not do. Spark's state store is used for plain
aggregations, such as the latest quotes, orders and trades.
"""
