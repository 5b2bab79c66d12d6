"""Batch plans: which rows each committed batch of a job will touch.

A plan is a DataFrame with one row per batch; written to a table it is the reviewable
manifest of a run, and rebuilt from a table's present state it is how a stopped run
resumes.
"""
