"""Column expressions for JSON parsing, lenient casting, text cleaning and naive timestamps."""
