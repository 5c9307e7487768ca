"""The named reports, views and jobs, composed from the operators.

Each report is a function from DataFrames to a DataFrame. Each ``run_*``
function takes a Spark session and a folder of Parquet tables and returns the
report over the whole of those tables.
"""
