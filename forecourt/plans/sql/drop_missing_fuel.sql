SELECT * FROM raw_listings WHERE fuel_type IS NOT NULL
