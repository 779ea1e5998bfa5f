"""Streaming jobs that update tables incrementally as raw files arrive.

Each job takes `(spark, data_dir)`, plus an optional `lake` and `pace` (a `StreamConfig`). By default it
processes all available files and returns its output table. When rerun on the same lakehouse, it resumes
from its checkpoint, and an interrupted micro-batch takes effect exactly once.
"""
