WITH sized AS (
    SELECT id, category, width * height * depth AS volume,
           CASE WHEN weight > 0 AND isfinite(weight) THEN ln(weight) END AS log_weight
    FROM {{warehouse_products > latest_rows}}
    WHERE width > 0 AND height > 0 AND depth > 0 AND isfinite(greatest(width, height, depth))
),
lines AS (
    SELECT category, count(*) AS n_training, count(DISTINCT volume) AS n_volumes,
           regr_slope(log_weight, ln(volume)) AS slope,
           regr_intercept(log_weight, ln(volume)) AS intercept
    FROM sized WHERE log_weight IS NOT NULL GROUP BY category
)
SELECT id, category, volume, coalesce(n_training, 0) AS n_training,
       CASE WHEN n_volumes >= 3 THEN exp(intercept + slope * ln(volume)) END AS estimated_weight
FROM sized LEFT JOIN lines USING (category)
WHERE log_weight IS NULL
