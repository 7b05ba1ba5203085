-- uses: merge_listing_updates
SELECT * FROM merge_listing_updates
