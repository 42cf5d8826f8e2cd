"""Housekeeping, backups and analysis of infrastructure-monitoring data on Apache Spark."""
