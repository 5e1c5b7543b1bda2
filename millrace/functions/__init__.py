"""Column expressions that parse raw text into typed values."""
