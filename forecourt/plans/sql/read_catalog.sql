WITH objects AS (
    SELECT catalog_version, try_cast(json_text AS JSON) AS edition FROM catalog_files
), entries AS (
    SELECT catalog_version, e.id AS place, e.key AS company, e.value AS models,
        e.type = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(e.value, '$[*]')) AS is_text_list
    FROM (FROM objects WHERE json_type(edition) = 'OBJECT'), json_each(edition) AS e
), readable AS (
    SELECT catalog_version FROM objects WHERE json_type(edition) = 'OBJECT'
    EXCEPT SELECT catalog_version FROM entries WHERE NOT is_text_list
)
SELECT catalog_version, company,
    (row_number() OVER (PARTITION BY catalog_version ORDER BY company))::INT AS position,
    arg_max(models, place)::VARCHAR[] AS models,
    catalog_version = (SELECT max(catalog_version) FROM readable) AS is_current
FROM entries JOIN readable USING (catalog_version)
GROUP BY catalog_version, company
