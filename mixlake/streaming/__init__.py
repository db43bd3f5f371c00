"""Streaming jobs that incrementally update tables as order and ticket files arrive.

Rows can arrive weeks late and must not be dropped, so these jobs do not use watermarks. To avoid unbounded
growth of Spark's state store, each micro-batch is aggregated independently and merged into the affected
partitions of the target table. Each stream stores its checkpoint under its target table's directory.
"""
