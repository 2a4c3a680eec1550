"""Structured Streaming jobs for incremental processing.

Each job returns a ``DataStreamWriter`` that checkpoints to the job's output directory. Set a
trigger and start it, or pass it to ``feeds.run_available_now``. Restarting a job on the same
directory resumes without losing or duplicating rows.

Revisions can arrive months late and must still be applied, so no job uses a watermark. Streaming
state is therefore limited to per-study aggregates, and per-SNP data is stored in Parquet instead.
"""
