SELECT landed_at::DATE AS landing_date, hour(landed_at)::INT AS landing_hour, count(*) AS n_records,
       count(*) FILTER (landed_at::DATE > dt::DATE) AS n_late,
       max(landed_at::DATE - dt::DATE)::INT AS max_lag_days,
       min(dt) AS oldest_dt, max(dt) AS newest_dt
FROM raw_products
GROUP BY ALL
