"""Structured Streaming jobs that apply the cleaning rules.

Late data is never dropped, and results do not depend on batch boundaries or restarts. ``sql/`` contains
the reference queries that the tests compare the final results against.
"""
