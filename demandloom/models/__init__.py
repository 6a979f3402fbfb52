"""Spark jobs that fit, tune, apply and explain forecasting models."""
