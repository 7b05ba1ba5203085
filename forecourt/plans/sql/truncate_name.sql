SELECT * REPLACE (array_to_string(string_split(name, ' ')[1:3], ' ') AS name) FROM raw_listings
