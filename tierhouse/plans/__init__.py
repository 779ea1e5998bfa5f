"""Batch jobs for a retail franchise chain.

Every job is a function of `(spark, data_dir)` that returns a DataFrame. Jobs that write tables also
take a `lake`, which defaults to a new scratch lakehouse. A `.sql` file named after a job defines
its expected result in plain SQL, and the tests validate the job against it.
"""
