"""Named queries over a catalogue, a folder with one Parquet table per input type.

Every query takes ``(spark, data_dir)`` and returns a DataFrame; ``heritor.sources.tables`` lists
the tables. Queries that also write files accept an ``output`` folder. If it is omitted, they
write to a new folder under ``spark.checkpoint.dir`` and log its path.
"""
