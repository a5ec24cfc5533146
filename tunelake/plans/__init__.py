"""Batch jobs and reports, organized by subject area.

Each area's transformations take DataFrames or a warehouse. Its ``queries`` module runs them
against a directory of source tables, and ``sql`` provides equivalent reference SQL for the tests.
"""
