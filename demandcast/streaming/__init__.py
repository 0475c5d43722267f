"""Structured Streaming versions of the feed and request jobs.

Sales lines and prediction requests arrive as new files in a folder. Each
stream keeps its progress in a checkpoint under the job's folder, so a
restarted query resumes where it stopped and replays an unfinished
micro-batch exactly.
"""
