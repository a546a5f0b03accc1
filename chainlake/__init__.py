"""chainlake: chain analytics on Spark.

Turns landed JSON block responses into block, transaction, program-call, fee,
transfer, token, swap, liquidity, price and hourly-metric tables, keeps them
current with upserts and Structured Streaming, and audits them with gap,
completeness and data-quality checks.  Every transformation is a function from
DataFrames to DataFrames built from Spark's own expressions.
"""

__version__ = "0.1.0"
