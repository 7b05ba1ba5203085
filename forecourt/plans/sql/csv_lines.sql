-- The fields of every non-empty line of both CSV feeds. Line 0 is a file's header.
WITH files AS (
    SELECT 'listing' AS feed, file_id, csv_text FROM listing_files
    UNION ALL SELECT 'trusted', file_id, csv_text FROM trusted_files
), cut AS (
    -- A token is one field and the delimiter after it. An unclosed quote runs to the end.
    SELECT feed, file_id,
        regexp_extract_all(
            regexp_replace(csv_text, '^\x{FEFF}', '') || chr(13) || chr(10),
            '(?:"(?:[^"]|"")*(?:"|$))?[^,\n]*(?:,|\n|$)'
        ) AS tokens
    FROM files
), tokens AS (
    SELECT feed, file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM cut
), fields AS (
    SELECT *,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY feed, file_id ORDER BY place
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line,
        regexp_extract(token, '^(?:"((?:[^"]|"")*)")?([^,\n]*?)(?:,|\r?\n)$', ['quoted', 'plain'])
            AS parts
    FROM tokens
    WHERE token <> ''
)
SELECT feed, file_id,
    row_number() OVER (PARTITION BY feed, file_id ORDER BY line) - 1 AS record_no,
    list(replace(parts.quoted, '""', '"') || parts.plain ORDER BY place) AS fields,
    bool_or(regexp_full_match(token, '"(?:[^"]|"")*')) AS unclosed
FROM fields
GROUP BY feed, file_id, line
HAVING NOT bool_and(token IN (chr(10), chr(13) || chr(10)))
