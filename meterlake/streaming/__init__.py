"""Structured Streaming jobs that consume the trip feed.

Each ``start_`` function takes a streaming DataFrame from any source and a ``StreamJob``, and
returns the running query. When restarted with the same directory, a job resumes from its
checkpoint without losing or duplicating messages.
"""
