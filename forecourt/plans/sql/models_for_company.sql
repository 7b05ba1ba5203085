-- uses: read_catalog
SELECT DISTINCT request_id, company, model, coalesce(c.models, []) AS models,
    coalesce(list_contains(c.models, model), false) AS model_offered
FROM valuation_requests LEFT JOIN (FROM read_catalog WHERE is_current) AS c USING (company)
