SELECT * FROM search_hits
UNION ALL
SELECT *, NULL FROM saved_hits
