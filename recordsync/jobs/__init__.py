"""Built-in jobs that run against a directory of tables.

Every job is a function ``job(spark, data_dir)`` that returns a DataFrame. Jobs that write output
also take ``out_dir``, which defaults to a new scratch directory. Where a job can be expressed in
SQL, ``sql/<job>.sql`` is an independent reference implementation, and the tests compare the two.
"""
