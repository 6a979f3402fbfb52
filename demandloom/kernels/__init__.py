"""NumPy routines for computations that are slow or impossible in SQL. Each runs inside a task, in bounded memory."""
