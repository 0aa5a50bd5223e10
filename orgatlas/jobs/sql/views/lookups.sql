-- The register responses without copies.
SELECT DISTINCT *, status IS NULL OR status = 429 OR status >= 500 AS transient
FROM register_responses
