"""The forecasting jobs and their intermediate tables, composed from the operators and models.

A function whose first arguments are ``(spark, source)`` is a runnable query: it reads its inputs from
``source`` and returns a DataFrame. The other functions take DataFrames and can be composed freely.
"""
