"""Column expressions: parsing, time arithmetic and bcrypt."""
