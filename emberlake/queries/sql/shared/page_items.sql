-- Each page's records; null if it is no JSON array of objects.
SELECT * EXCLUDE parsed,
       if(len(list_filter(parsed, lambda item: item IS NULL OR json_type(item) != 'OBJECT')) = 0,
          parsed, NULL) AS items
FROM (
    SELECT *, if(json_valid(response_text) AND regexp_matches(response_text, '^\s*\['),
                 response_text, NULL)::JSON::JSON[] AS parsed
    FROM backfill_pages
)
