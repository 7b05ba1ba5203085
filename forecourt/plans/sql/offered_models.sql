-- The distinct models of the current catalog.
-- uses: read_catalog
SELECT DISTINCT company, unnest(models) AS model FROM read_catalog WHERE is_current
