"""Spark SQL expression builders that take and return SQL strings.

Most expressions here repeat over sensors and centroids. Passing them as strings takes one JVM call
instead of one per operand, and Catalyst compiles them like any other column.
"""
