"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding one ``<table>.parquet`` per source. The
jobs that depend on the run's clock take it as ``now``, which defaults to the
present time.

``functions``: column expressions applied to the sources; ``operators``:
filters, lookups, unions and watermark selection; ``pricing``: the pricing
rules and ledgers; ``fact``: the fact, its keys, checks, loads and reports;
``activity``: what wallets do over time, and the prices that applied.
"""
