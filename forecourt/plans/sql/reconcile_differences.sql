-- uses: car_copies
SELECT *, clean_rows + lpg_rows = trusted_rows AS explained
FROM car_copies
WHERE clean_rows <> trusted_rows
