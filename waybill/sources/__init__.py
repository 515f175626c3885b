"""Readers for the landing zone, the raw logs, the ledger and feed schemas."""
