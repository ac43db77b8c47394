"""Column expressions for parsing point-of-sale text, using only built-in Spark functions.

The larger expressions take column names and are memoised, because building one takes hundreds
of JVM calls and nearly every job reuses the same few.
"""
