-- uses: local_approvals, lead_stages
SELECT doc_id, min(local_at) AS doc_approved_date, max(local_at) AS last_approved_date
FROM local_approvals
SEMI JOIN lead_stages USING (macro_id)
GROUP BY doc_id
