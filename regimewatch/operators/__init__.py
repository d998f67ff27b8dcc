"""DataFrame operators: each takes DataFrames and returns a DataFrame.

Operators are free of I/O except the sinks, so the same code serves batch
jobs and Structured Streaming micro-batches.
"""
