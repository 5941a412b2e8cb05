"""Structured Streaming jobs that keep stored tables up to date as files arrive.

No stream sets a watermark. Transfers and rate corrections can arrive months late and must still be
counted, and a single row dated years in the future would otherwise close every open window.
"""
