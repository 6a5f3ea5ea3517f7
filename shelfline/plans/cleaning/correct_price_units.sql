WITH priced AS (FROM warehouse_products WHERE price > 0 AND isfinite(price)),
moves AS (
    SELECT s.dt, s.category, round(log10(max(s.price) / k.price))::INT AS power
    FROM staged_products AS s JOIN {{priced > latest_rows}} AS k USING (id)
    WHERE s.price > 0 AND isfinite(s.price)
    GROUP BY s.dt, s.category, id, k.price
),
wrong_units AS (
    SELECT dt, category, pow(10, power) AS unit_factor
    FROM moves
    GROUP BY dt, category, power
    QUALIFY power <> 0 AND count(*) >= 3
        AND count(*) >= 0.75 * sum(count(*)) OVER (PARTITION BY dt, category)
)
SELECT dt, category, id, price, unit_factor, price / unit_factor AS corrected_price
FROM staged_products JOIN wrong_units USING (dt, category)
