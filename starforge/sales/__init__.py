"""The sales warehouse model and its built-in jobs.

Every job takes a session and a folder of input tables (see `tables`) and returns a DataFrame.
Jobs that write output use a new directory under `spark.checkpoint.dir` and return the data read
back from it. A `.sql` file next to a job contains the equivalent query in plain SQL.
"""
