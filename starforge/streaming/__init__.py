"""Keep warehouse tables up to date with Structured Streaming instead of periodic batch runs.

Every job takes a `StreamRun` and returns the started query. A job restarted with the same
checkpoint resumes where it stopped, and replaying a micro-batch is idempotent.
"""
