"""Reading the raw retail tables and storing cleaned ones."""
