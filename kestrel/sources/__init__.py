"""Readers and writers: the stored tables, delimited text output and fitted models."""
