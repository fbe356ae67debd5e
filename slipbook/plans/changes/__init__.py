"""Batch jobs on the slip change log: merges, version history and impact analysis."""
