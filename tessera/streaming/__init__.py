"""Structured Streaming jobs: ledger balances, employee table upkeep, request counters."""
