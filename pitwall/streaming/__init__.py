"""Streaming jobs that incrementally update tables as Parquet files arrive in a landing directory.

Rows may arrive out of order and arbitrarily late, so there are no watermarks. Each job stores its
table and checkpoint in its own subdirectory of ``output_dir`` and can restart after any stop with
no data loss or double counting. By default a job processes all available files and returns its
table. With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped.
"""
