"""Streaming jobs that incrementally update stored tables as statement files arrive.

Each run processes the files added since the last run with the same ``out_dir``, and then stops. Late statements are
always accepted, so there are no watermarks, and the result is independent of arrival order and micro-batch
boundaries.
"""
