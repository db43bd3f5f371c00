"""Column-level SQL expression builders.

Each function takes and returns Spark SQL expression strings, for use with ``selectExpr``, ``where`` or ``expr``.
With strings, constants such as ``0.95`` stay exact decimals, and a projection of a hundred derived columns
needs one JVM call instead of thousands.
"""
