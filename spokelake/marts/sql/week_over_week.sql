WITH weeks AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY avg_availability_rate NULLS LAST)
                  AS city_rank
    FROM ${weekly_trends}
)
SELECT this.city, this.week_start, this.avg_availability_rate, this.city_rank,
       previous.avg_availability_rate AS previous_rate,
       previous.city_rank AS previous_rank,
       this.avg_availability_rate / nullif(previous_rate, 0) AS rate_ratio,
       this.active_stations - previous.active_stations AS station_change
FROM weeks AS this
LEFT JOIN weeks AS previous
    ON previous.city = this.city AND previous.week_start = this.week_start - 7
