"""Continuous refresh of the fact from a transaction stream."""
