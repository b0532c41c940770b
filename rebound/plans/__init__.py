"""Jobs: each reads the tables in a folder and returns the job's result as a DataFrame.

A job takes ``(spark, tables_dir)``; ``tables_dir`` holds one Parquet folder per table.
"""
