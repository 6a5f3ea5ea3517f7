SELECT id, dt, price FROM {{warehouse_products > latest_rows}}
