"""Batch jobs that maintain stored tables. All are safe to interrupt at any point and rerun.

Each module has a class that manages the tables under a `store` directory and accepts DataFrames,
and a function that runs it on a data directory. Without a `store`, tables go to scratch space.
"""
