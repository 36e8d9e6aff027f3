SELECT date, day(date)::INT AS day, month(date)::INT AS month, strftime(date, '%b') AS month_name,
       monthname(date) AS month_full_name, year(date)::INT AS year, quarter(date)::INT AS quarter,
       if(month(date) <= 6, 1, 2) AS semester, (isodow(date) - 1)::INT AS weekday,
       dayname(date) AS weekday_name, date IN (SELECT date FROM holiday_days) AS is_holiday,
       isodow(date) >= 6 AS is_weekend
FROM (SELECT range::DATE AS date FROM range(DATE '2000-01-01', DATE '2028-01-01', INTERVAL 1 DAY))
