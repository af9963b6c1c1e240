"""Column expressions: parsing of invoice text, identity keys, display formats, lookups."""
