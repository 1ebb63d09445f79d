"""barwise: Spark-native analytics for market price bars (OHLCV).

Ingest landed bars and vendor replies, clean and deduplicate them, derive
per-ticker indicators, flag price spikes, volume shocks and VWAP divergences,
and produce report tables, in batch or as new bars land.
"""

__version__ = "0.1.0"
