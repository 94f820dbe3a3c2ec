"""Restartable Structured Streaming jobs that consume the message topic.

Time-window aggregations use Spark's state store. Order-dependent logic runs in `foreachBatch` and
stores its state in small tables, because a per-key stateful function would route all of a
high-volume ad's events through a single task.
"""
