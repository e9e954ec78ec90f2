"""Jobs over the retail tables, each a function of (spark, root)."""
