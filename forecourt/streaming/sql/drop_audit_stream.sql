-- uses: scraped_ads
SELECT make_timestamp(epoch_us(posted_at))::DATE AS posted_day, coalesce(reason, 'kept') AS outcome,
    count(*) AS listings, count(*) / sum(count(*)) OVER (PARTITION BY posted_day) AS share
FROM scraped_ads
GROUP BY posted_day, outcome
