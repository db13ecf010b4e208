"""Structured Streaming versions of the batch steps, which process files as they arrive.

Every job returns its started query. By default it processes all available files and stops; with
a trigger interval in ``every`` (such as '1 minute') it keeps running. Restarting with the same
``checkpoint_path`` resumes where it stopped, without losing or duplicating rows.
"""
