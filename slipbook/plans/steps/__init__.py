"""Intermediate steps of the five reports, exposed as standalone jobs.

These jobs share their code with the reports, so an unexpected metric can be traced back one filter,
join or aggregation at a time.
"""
