-- The canonical spelling of `text` as a value of its `kind`; null if it is none.
CASE
    WHEN kind = 'text' THEN text
    WHEN kind = 'number' THEN
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN CAST(TRY_CAST(trim(text) AS DECIMAL(38, 9)) AS VARCHAR) END
    WHEN regexp_full_match(text, ' *\d{4}-\d\d-\d\d([Tt ]\d\d:\d\d:\d\d(\.\d{1,6})?)? *')
        OR regexp_full_match(text, '(?i) *(\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4})( \d\d:\d\d:\d\d [AP]M)? *')
    THEN strftime(
        try_strptime(replace(upper(trim(text)), 'T', ' '), [
            '%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f',
            '%m/%d/%Y', '%m/%d/%Y %I:%M:%S %p', '%Y/%m/%d', '%Y/%m/%d %I:%M:%S %p']),
        '%Y-%m-%d %H:%M:%S.%f')
END
