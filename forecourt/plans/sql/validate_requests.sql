-- uses: score_requests
SELECT request_id, error FROM score_requests
