"""Queries over a tables folder: each function takes (spark, tables_dir) and returns a DataFrame.

These bind the mailbox tables to the operators.  Jobs that write tables
(daily load, response refresh, triage run) live in ``tidemark.plans.jobs``.
"""
