"""Customer and sales analyses: incremental needs, product adoption, sales owners and contract history."""
