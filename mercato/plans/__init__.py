"""Jobs: each takes a session and the folder of stored tables and returns a DataFrame.

Stored tables live as ``<tables_dir>/<name>.parquet``.  Parameters a job
needs (periods, years, addresses) are keyword arguments; where a job writes
files or tables it does so under :func:`mercato.session.output_root` unless a
folder is given.
"""
