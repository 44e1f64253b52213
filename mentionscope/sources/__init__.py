"""Scans of the input tables, the registry and the ledgers, and the sinks."""
