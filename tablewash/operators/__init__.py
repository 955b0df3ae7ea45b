"""Schema-agnostic DataFrame operators that pass unrelated columns through unchanged."""
