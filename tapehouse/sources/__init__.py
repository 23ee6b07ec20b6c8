"""Data sources and sinks: Parquet tables, candle files, databases and the broker API."""
