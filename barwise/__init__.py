"""barwise: market bars, trading signals and trade analytics on Spark.

Ticks become session-aware OHLCV bars; bars feed moving averages, crossovers and
entry/exit rules; signals become orders in a duplicate-free ledger; orders pair into
trades whose performance is reported per contract, per strategy and per parameter set.
Everything is a DataFrame transformation, in batch or Structured Streaming.
"""

__version__ = "0.1.0"
