"""Whole analyses built from the operators.

Each module holds functions over DataFrames and, for every analysis, a
function of ``(spark, folder)`` that reads the standard tables from a
folder of Parquet files and returns the result DataFrame.
"""
