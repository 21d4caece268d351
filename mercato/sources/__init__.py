"""Readers: stored tables, the incoming file folder, workbooks, CSV and JDBC."""
