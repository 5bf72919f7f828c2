"""Reading, parsing, loading, storing and exporting ledgers."""
