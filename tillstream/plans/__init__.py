"""Named queries: each is a function of ``(spark, data_dir)`` that runs one job on a dataset.

These modules only select tables and parameters; the logic lives in the other packages. Jobs write
any output to a new directory under ``spark.checkpoint.dir`` and never modify the input dataset.
"""
