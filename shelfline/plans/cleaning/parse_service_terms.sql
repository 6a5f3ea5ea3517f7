WITH matches AS (
    SELECT id, lower(warrantyinformation) AS warranty,
           regexp_extract(warranty, '(?:^|\D)(\d{1,4})[ -](month|year)', ['n', 'unit']) AS cover,
           regexp_extract(
               lower(shippinginformation), '(?:^|\D)(\d{1,4})(?:-(\d{1,4}))?[ -](day|week)',
               ['low', 'high', 'unit']
           ) AS ship
    FROM {{warehouse_products > latest_rows}}
)
SELECT id,
       coalesce(
           try_cast(cover.n AS INT) * if(cover.unit = 'year', 12, 1),
           CASE WHEN contains(warranty, 'no cover') THEN 0 END
       ) AS warranty_months,
       try_cast(ship.low AS INT) * if(ship.unit = 'week', 7, 1) AS min_ship_days,
       coalesce(try_cast(ship.high AS INT) * if(ship.unit = 'week', 7, 1), min_ship_days)
           AS max_ship_days
FROM matches
