"""Structured Streaming jobs that incrementally update tables from the feeds and change logs.

Each run processes the files that arrived since the last run with the same output directory, then
stops; schedule it to meet your freshness requirements. Records can arrive more than a year late
and must still be processed, so no job uses a watermark or drops late data.
"""
