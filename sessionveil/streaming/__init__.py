"""Structured Streaming jobs.

Each ``start_*`` function or ``start`` method takes any streaming DataFrame and returns the running
query. ``every`` sets the trigger interval, such as ``"30 seconds"``; without it, the query
processes all available data and stops. The checkpoint is stored next to the output, so restarting
at the same location resumes the query without losing or duplicating rows.

The ``*_stream`` functions run such a job over a table in a data folder and return the result.
When rerun with the same ``output_dir``, they process only the table's new files.

Late rows and late duplicates are always handled, so only the private releases use a watermark.
State is stored in RocksDB or as bitmaps of seen ids.
"""
