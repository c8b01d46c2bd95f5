"""Reading tables and spreadsheets, and publishing results."""
