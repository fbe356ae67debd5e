"""Condominium billing and delinquency analytics on Apache Spark."""
