SELECT * FROM raw_listings WHERE fuel_type IS DISTINCT FROM 'LPG'
