"""Structured Streaming jobs. Each takes a session, a data folder and `StreamOptions`.

By default, a job processes all available files and returns its stored result. When rerun with the
same `out_dir`, it resumes from its checkpoint with exactly-once semantics. Late data is always
included, however late it arrives, so no job sets a watermark.
"""
