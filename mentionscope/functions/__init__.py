"""Column-level building blocks: name matching, dates, text and HTML extraction."""
