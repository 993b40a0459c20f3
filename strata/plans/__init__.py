"""The sales warehouse: silver, gold, exploration, analytics, reports, quality, loads and merges.

Each query function takes ``(spark, source_dir)`` and returns a DataFrame.
"""
