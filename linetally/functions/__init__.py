"""Column expressions: parsing, time, rendering. No job runs here."""
