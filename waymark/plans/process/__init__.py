"""Sales process metrics: durations, progress, backlog and document reviews."""
