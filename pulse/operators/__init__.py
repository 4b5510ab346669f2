"""The report metrics, as functions from DataFrames to DataFrames."""
