"""Structured Streaming jobs: ingest, archive and the realtime view.

A batch that ran but whose commit wasn't recorded runs again.  Nothing is then written
twice: appended files are listed in Spark's commit log, a micro-batch's own folder is
overwritten, and keyed tables absorb equal writes.
"""
