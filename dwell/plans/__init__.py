"""Composite jobs built from the operators: extraction, cleaning, splitting and encoding,
training, publishing and the reports around them."""
