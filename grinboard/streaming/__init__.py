"""Long-running Structured Streaming jobs.

Each module has a ``start_...`` function, which takes any streaming DataFrame and a ``JobHome``,
and a function that reads the job's output. It also defines the job's *report*: a function of
``(spark, data_dir)`` that streams the files available in ``data_dir`` and returns the output.
When called again with the same ``folder``, a report resumes from its checkpoint.
"""
