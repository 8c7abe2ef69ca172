"""Column expressions: text, dates, money, strict parsing, CSV fields and XML."""
