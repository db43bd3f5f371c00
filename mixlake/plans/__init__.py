"""Jobs grouped by business domain.

In each package, transformations take and return DataFrames, ``products`` declares the published
tables, and ``queries`` runs each job on a dataset directory as ``query(spark, data_dir)``.
"""
