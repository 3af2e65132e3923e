"""Jobs and reports, grouped by subject.

Each is a DataFrame transformation paired with an entry point that takes ``(spark, data_dir)``.
Entry points treat the tables in ``data_dir`` as read-only; any writes go to a scratch warehouse.
"""
