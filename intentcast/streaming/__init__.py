"""Streaming jobs that incrementally update tables as files arrive in a data directory.

Each job processes the available files and returns its table, or runs continuously if
`poll_seconds` is set. Restarting with the same `work_dir` resumes from the checkpoint. Results do
not depend on arrival order or micro-batch boundaries. Late events are always accepted, so there
are no watermarks.

Where a job's final result can be expressed in SQL, `sql/<job>.sql` holds the equivalent query.
"""
