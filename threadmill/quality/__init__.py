"""Data quality reports for the dumps, the ledger and the stored tables."""
