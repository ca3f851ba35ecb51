-- Aggregate expression: mean bikes over mean bikes plus mean docks.
avg(free_bikes::DOUBLE) / nullif(avg(free_bikes::DOUBLE) + avg(empty_slots::DOUBLE), 0)
