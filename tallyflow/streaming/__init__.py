"""Structured Streaming jobs for topic messages, file notifications and user files.

Every ``start_*`` function returns its active streaming queries. A job restarted from the same
checkpoint resumes without data loss or duplicates.
"""
