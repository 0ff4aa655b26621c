SELECT o.id, client_id, name AS client_name, amount, order_date
FROM raw_orders AS o LEFT JOIN raw_clients AS c ON c.id = client_id
WHERE client_id IS NULL OR c.id IS NOT NULL
