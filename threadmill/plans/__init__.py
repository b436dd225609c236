"""Jobs that write tables: loads, updates, repairs and exports."""
