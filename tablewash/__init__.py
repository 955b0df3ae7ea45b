"""Audit, repair and deduplicate e-commerce tables with Apache Spark."""
