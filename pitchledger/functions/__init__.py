"""Column expressions for text, type conversion, headers, CSV, HTML and scoring rules."""
