"""Ledger operators: metrics, quality rules, model scoring and maintenance."""
