"""Tables maintained incrementally with Structured Streaming.

Each job takes streaming DataFrames and a root directory, processes the data that arrived since its last run, and
returns its table. Allowed lateness is unbounded, and results do not depend on batch boundaries or arrival order.
"""
