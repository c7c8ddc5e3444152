"""Transformations from DataFrames to DataFrames or models, independent of storage paths and topics."""
