"""Column expressions for names, text and numbers that never raise on malformed data.

Each takes a column name or a SQL expression. The logic is written in SQL because that takes a
single JVM call, and streaming queries rebuild their plans for every micro-batch.
"""
