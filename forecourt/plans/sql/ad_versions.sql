-- The scraped row and the distinct updates of every ad, numbered in order of change.
-- uses: judged_ads
SELECT *, reason IS NULL AND withdrawn IS NOT TRUE AS live,
    row_number() OVER (PARTITION BY listing_id ORDER BY changed_at NULLS FIRST, update_id)
        AS version
FROM (SELECT DISTINCT ON (listing_id, update_id) * FROM judged_ads WHERE feed <> 'export')
