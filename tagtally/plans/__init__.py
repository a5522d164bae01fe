"""Runnable jobs: each reads the landing tables from a folder, runs operators
and returns (and where the job publishes a table, writes) the result."""
