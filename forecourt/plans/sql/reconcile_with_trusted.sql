-- uses: car_copies
SELECT *, only_clean = 0 AND only_trusted = 0 AS matches
FROM (
    SELECT coalesce(sum(c.clean_rows), 0)::BIGINT AS clean_rows,
        coalesce(sum(c.trusted_rows), 0)::BIGINT AS trusted_rows,
        coalesce(sum(greatest(c.clean_rows - c.trusted_rows, 0)), 0)::BIGINT AS only_clean,
        coalesce(sum(greatest(c.trusted_rows - c.clean_rows, 0)), 0)::BIGINT AS only_trusted
    FROM car_copies AS c
)
