"""Batch jobs that write tables: loading exports, merging the change feed and running the study.

Every job takes its paths as arguments and is safe to interrupt and rerun at any point.
"""
