WITH rules (column_name, rule_name, longest) AS (
    VALUES ('id', 'unique', NULL), ('id', 'not_null', NULL), ('incident_number', 'not_null', NULL),
           ('incident_date', 'not_null', NULL), ('battalion', 'not_null', NULL),
           ('battalion', 'max_length', 3), ('neighborhood_district', 'max_length', 20),
           ('zipcode', 'max_length', 5)
)
SELECT column_name, rule_name,
       coalesce(sum(CASE WHEN rule_name = 'unique' AND text NOT NULL AND copies > 1 THEN 1
                         WHEN rule_name = 'not_null' AND text IS NULL THEN copies
                         WHEN length(text) > longest THEN copies END), 0)::BIGINT AS failures,
       failures = 0 AS passed
FROM rules
LEFT JOIN (SELECT name, text, count(*) AS copies FROM export_text GROUP BY ALL) ON name = column_name
GROUP BY column_name, rule_name
