"""Column functions: JSON (Variant) helpers and value codecs."""
