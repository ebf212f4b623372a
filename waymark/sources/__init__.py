"""Read source tables and job-board pages, and write results."""
