"""Price models and their training routines.

Spark aggregates the listings into sufficient statistics whose size is independent of the row
count. The NumPy solvers operate only on those aggregates.
"""
