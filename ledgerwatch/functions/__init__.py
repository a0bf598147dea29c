"""Column expressions shared by the operators: time attributes, bins, parsing, ordinals."""
