"""Batch jobs. Each takes a SparkSession, a data directory and `JobOptions`, and returns its result.

A job wires inputs, operators and outputs together. The `sql` directory contains plain SQL
reference implementations of most jobs, which the tests compare results against.
"""
