SELECT mart, city, day, count(*) AS row_count, sum(control)::BIGINT AS total,
       avg(avg_free_bikes) AS mean_free_bikes
FROM ${mart_rows}
GROUP BY ALL
