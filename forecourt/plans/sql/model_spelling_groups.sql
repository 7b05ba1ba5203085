-- uses: prepare_listings
WITH RECURSIVE spellings AS (
    SELECT company, model, count(*) AS listings,
        translate(model, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
    FROM prepare_listings
    WHERE company IS NOT NULL AND model IS NOT NULL
    GROUP BY company, model
), shortened AS (
    SELECT *, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT *, unnest(generate_series(1, length(word))) AS place FROM spellings)
    WHERE length(word) >= 5
), one_way AS (
    SELECT company, a.model, b.model AS other
    FROM spellings AS a JOIN spellings AS b USING (company, word)
    UNION
    SELECT company, a.model, b.model
    FROM shortened AS a JOIN shortened AS b USING (company, place, rest)
    UNION
    SELECT a.company, a.model, b.model
    FROM shortened AS a JOIN spellings AS b ON a.company = b.company AND a.rest = b.word
    WHERE length(b.word) >= 5
), links AS (
    FROM one_way UNION SELECT company, other, model FROM one_way
), reached AS (
    FROM links
    UNION
    SELECT r.company, r.model, l.other
    FROM reached AS r JOIN links AS l ON l.company = r.company AND l.model = r.other
)
SELECT own.company, own.model, own.listings,
    first(peer.model ORDER BY peer.listings DESC, peer.model) AS standard_model,
    count(*) AS spellings
FROM spellings AS own
JOIN reached USING (company, model)
JOIN spellings AS peer ON peer.company = own.company AND peer.model = reached.other
GROUP BY own.company, own.model, own.listings
