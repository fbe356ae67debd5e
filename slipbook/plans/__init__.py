"""Batch jobs, organized by subject area.

Each module contains DataFrame transformations and the `@job` entry points that apply them to the
tables in a data directory. The `sql` directories contain the equivalent plain SQL queries.
"""
