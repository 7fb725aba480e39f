"""Predefined reports and jobs: functions that take (spark, data_dir) and return a DataFrame.

A plan reads the input tables from `data_dir`, calls the operators and jobs, and returns the result.
Plans that write take a `store` directory; if it is omitted, they write to a temporary directory as
a dry run. Each module has a companion `_sql` module with equivalent reference SQL for the tests.
"""
