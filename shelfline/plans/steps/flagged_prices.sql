SELECT dt, id, price, price <= 1000000 AS is_price_reasonable FROM {{typed_numbers}}
