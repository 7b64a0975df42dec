"""Column-level functions: name rules, missing-value markers, geometry text,
text normalisation and capacity parsing."""
