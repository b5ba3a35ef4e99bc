"""End-to-end jobs over a folder of line tables.

Each query function takes ``(spark, tables_dir)`` and returns a lazy DataFrame;
``jobs`` writes results as text, ``incremental`` keeps stored tables current.
"""
