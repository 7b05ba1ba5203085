-- The answer of every saved model to each request, without second deliveries.
-- uses: saved_quotes
SELECT DISTINCT ON (request_id, model_version) * FROM saved_quotes WHERE feed = 'request'
