"""Column expressions: calendars, lenient parsing, CSV text, probability and small matrices."""
