"""Generic DataFrame transformations with no movie- or cell-specific logic."""
