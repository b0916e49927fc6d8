"""Racing features and tables, implemented as transformations with no input or output paths."""
