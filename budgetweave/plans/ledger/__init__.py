"""Ledger analysis jobs."""
