SELECT mart, city, count(*) AS row_count, min(day) AS first_day, max(day) AS last_day,
       sum(control)::BIGINT AS total, avg(avg_free_bikes) AS mean_free_bikes
FROM ${mart_rows}
GROUP BY ALL
