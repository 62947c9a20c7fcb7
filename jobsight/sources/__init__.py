"""Readers and writers: stored tables, raw JSON records, link lists, text files, CSV and catalog tables."""
