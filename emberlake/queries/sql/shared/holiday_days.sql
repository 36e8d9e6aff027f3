-- Actual and observed US federal holidays, found by numbering each month's weekdays.
WITH numbered AS (
    SELECT date, strftime(date, '%m %a') AS slot,
           row_number() OVER (PARTITION BY strftime(date, '%Y %m %a') ORDER BY date) AS nth,
           count(*) OVER (PARTITION BY strftime(date, '%Y %m %a')) AS last_nth
    FROM (SELECT range::DATE AS date FROM range(DATE '1900-01-01', DATE '2101-01-01', INTERVAL 1 DAY))
), fixed AS (
    SELECT date FROM numbered
    WHERE strftime(date, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25')
       OR strftime(date, '%m-%d') = '06-19' AND year(date) >= 2021
)
SELECT date FROM numbered
WHERE slot || ' ' || nth IN ('01 Mon 3', '02 Mon 3', '09 Mon 1', '10 Mon 2', '11 Thu 4')
   OR slot = '05 Mon' AND nth = last_nth
UNION SELECT date FROM fixed
UNION SELECT date - 1 FROM fixed WHERE isodow(date) = 6
UNION SELECT date + 1 FROM fixed WHERE isodow(date) = 7
