"""Schedulable jobs that read a source, apply operators, and store and report the results."""
