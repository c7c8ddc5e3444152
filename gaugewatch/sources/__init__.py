"""Readers and writers for CSV files, message topics, models, the history table and the serving table.

Paths can be on any Spark-supported file system with atomic directory renames. This package never
deletes data written by an earlier run: replaced data stays on disk but is hidden from readers.
"""
