"""Structured Streaming jobs that incrementally update tables as ledger rows and files arrive.

Each job takes a feed and a :class:`~budgetweave.sources.store.TableStore`, and returns a
``DataStreamWriter`` for the caller to start with a trigger of their choice. None sets a watermark:
postings can arrive months late, and dropping them would leave the ledger unbalanced.
"""
