SELECT strftime(date_hour, '%Y%m%d%H') AS date_key, date_hour, hour(date_hour)::INTEGER AS hour,
       (dayofweek(date_hour) + 1)::INTEGER AS day_of_week, day(date_hour)::INTEGER AS day_of_month,
       week(date_hour)::INTEGER AS week_of_year, month(date_hour)::INTEGER AS month,
       year(date_hour)::INTEGER AS year, isodow(date_hour) > 5 AS weekend_flag
FROM (SELECT TIMESTAMP '2025-01-01' + to_hours(range) AS date_hour FROM range(37514))
