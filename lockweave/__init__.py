"""Deadlock and contention analytics over lock logs, built on Spark DataFrames."""

__version__ = "0.1.0"
