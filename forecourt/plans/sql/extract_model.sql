SELECT listing_id, name, company,
    coalesce(CASE WHEN company = 'Maruti' THEN words[3] END, words[2], words[1]) AS model
FROM (SELECT *, regexp_extract_all(name, '[^\pZ\t-\r\x85]+') AS words FROM raw_listings)
