-- Project history with each entry's time on the local wall clock.
SELECT *, timezone('America/Mexico_City', timezone('UTC', created_at)) AS local_at
FROM crm_project_history
