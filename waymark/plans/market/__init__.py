"""Job market analytics: demand by skill, role and place, and listing turnover."""
