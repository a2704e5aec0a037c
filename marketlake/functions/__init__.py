"""Column expressions: lenient JSON fields, integer text, masking, labels, ratios and epochs."""
