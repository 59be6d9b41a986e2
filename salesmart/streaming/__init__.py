"""Structured Streaming jobs that incrementally update stored tables.

Each ``stream_*`` function processes all available files and returns the stored result.
Rerunning it with the same ``out_dir`` resumes from the checkpoint. The job classes accept any
streaming DataFrame and can also run continuously; see :class:`salesmart.streaming.job.StreamJob`.
"""
