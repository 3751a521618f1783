"""Structured Streaming versions of the cleaning and running totals.

Progress is recorded in checkpoint folders under the shared folder, so a
stopped job resumes where it left off without losing or repeating records.
"""
