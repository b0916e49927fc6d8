"""Batch jobs. Each takes a Spark session and the archive directory, and returns its result.

Jobs that save output write to named subdirectories of ``output_dir`` and overwrite only those. Without
an ``output_dir`` they use temporary storage that lasts as long as the Spark application. Each job
with an exact result has an equivalent reference query in an adjacent ``.sql`` file.
"""
