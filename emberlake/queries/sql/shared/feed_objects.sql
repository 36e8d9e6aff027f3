SELECT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL)::JSON AS object
FROM feed_records
