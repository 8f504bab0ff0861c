SELECT job_id, status_id, list(DISTINCT term ORDER BY term) AS terms
FROM counted
JOIN track_terms ON term <> '' AND contains(text, term)
GROUP BY job_id, status_id
