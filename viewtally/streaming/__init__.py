"""Structured Streaming jobs that read Parquet files from a landing folder.

Each ``start_*`` function takes a landing folder and an output folder. The checkpoint is stored in
the output folder, so restarting with the same folder resumes the stream. The corresponding
``(spark, tables_dir)`` job backfills that output by replaying a full table, and resumes in the
same way. ``spark.sql.shuffle.partitions`` is fixed when a stream first starts, so size it for the
stream's eventual state rather than for the backfill.
"""
