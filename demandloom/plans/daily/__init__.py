"""Daily demand per warehouse, from raw order lines: cleaning, profiling, features, backtests and classical models."""
