"""Atomic writers that never expose partial output, even if a task or job fails."""
