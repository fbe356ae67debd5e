"""Audits of source data, billing, reports and report delivery."""
