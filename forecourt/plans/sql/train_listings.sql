-- The train side of the split.
-- uses: sided_listings
SELECT * FROM sided_listings WHERE side = 'train'
