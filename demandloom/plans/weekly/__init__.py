"""Weekly sales per store and department: loading, profiling, feature matrix, holdout forecasts and evaluation."""
