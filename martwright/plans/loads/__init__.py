"""Loads for tables that persist across runs: orders, revenue, events, customer history and contacts."""
