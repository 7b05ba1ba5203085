WITH counts AS (
    SELECT field, value, count(*) AS copies
    FROM raw_listings UNPIVOT INCLUDE NULLS (
        value FOR field IN (name, company, year, price, kms_driven, fuel_type)
    )
    GROUP BY ALL
)
SELECT field, sum(copies)::BIGINT AS listings,
    coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_values,
    coalesce(sum(copies) FILTER (replace(value, ' ', '') = ''), 0)::BIGINT AS blank_values,
    count(value) AS distinct_values, max(length(value))::INT AS max_length,
    first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(copies) FILTER (value IS NOT NULL) AS top_count
FROM counts
GROUP BY field
