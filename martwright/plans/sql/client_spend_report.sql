SELECT name AS client_name, sum(amount)::DECIMAL(18, 2) AS total_spent
FROM raw_orders JOIN raw_clients AS c ON c.id = client_id
GROUP BY name
