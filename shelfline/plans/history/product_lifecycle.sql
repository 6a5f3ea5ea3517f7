WITH listed AS (SELECT DISTINCT id, dt FROM warehouse_products),
spans AS (
    SELECT id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS days_listed
    FROM listed GROUP BY id
),
gaps AS (
    SELECT s.id, count(*) AS length
    FROM spans AS s
    JOIN (SELECT DISTINCT dt FROM listed) AS d ON d.dt BETWEEN first_dt AND last_dt
    ASOF JOIN listed AS seen ON s.id = seen.id AND d.dt >= seen.dt
    WHERE d.dt <> seen.dt
    GROUP BY s.id, seen.dt
)
SELECT id, first_dt, last_dt, days_listed, coalesce(sum(length), 0)::BIGINT AS days_absent,
       count(length) AS n_gaps, coalesce(max(length), 0) AS longest_gap,
       last_dt = (SELECT max(dt) FROM listed) AS is_active
FROM spans LEFT JOIN gaps USING (id)
GROUP BY id, first_dt, last_dt, days_listed
