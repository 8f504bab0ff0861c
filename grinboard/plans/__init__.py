"""Batch jobs, grouped by subject.

Each job is a function from DataFrames to a DataFrame. It is paired with a *report*: a function of
``(spark, data_dir)`` that runs the job on a directory of tables with the standard settings.
Reports that write files use ``folder``, or a temporary directory removed on application exit.
"""
