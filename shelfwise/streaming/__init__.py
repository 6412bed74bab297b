"""Structured Streaming jobs: raw landing, current-state tables and running reject counts.

Feeds arrive as Parquet files in a landing folder, one file per fetch run, named after the
feed (``order_feed*.parquet``, ``sale_feed*.parquet``, ``stock_feed*.parquet``).  Each job
keeps its progress in a checkpoint folder, so a stopped job resumes where it left off.
"""
