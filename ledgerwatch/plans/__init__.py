"""Jobs: each reads the tables of a warehouse folder and runs one operator chain.

Every job takes ``(spark, data_dir, **parameters)`` and returns a lazy
DataFrame, so callers decide when to act and can inspect the plan first.
"""
