"""Reusable, job-agnostic DataFrame operators, parameterised by column name."""
