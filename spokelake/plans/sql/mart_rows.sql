-- The rows of all five marts, reduced to what their control totals need.
SELECT 'station_utilization' AS mart, city, date AS day, readings_count AS control, avg_free_bikes
FROM ${station_utilization}
UNION ALL
SELECT 'city_comparison', city, date, total_stations, avg_free_bikes FROM ${city_comparison}
UNION ALL
SELECT 'city_hourly_trends', city, date, active_stations, avg_free_bikes FROM ${city_hourly_trends}
UNION ALL
SELECT 'weekly_trends', city, week_start, active_stations, avg_free_bikes FROM ${weekly_trends}
UNION ALL
SELECT 'station_ranking', city, date, utilization_rank, avg_free_bikes FROM ${station_ranking}
