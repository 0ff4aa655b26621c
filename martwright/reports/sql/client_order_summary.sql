WITH paused AS (
    SELECT *, nullif(order_date - lag(order_date) OVER (PARTITION BY client_id ORDER BY order_date), 0) AS pause
    FROM raw_orders
)
SELECT c.id AS client_id, name, count(o.id) AS order_count, sum(amount)::DECIMAL(18, 2) AS total_spent,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    ((SELECT max(order_date) FROM raw_orders) - last_order_date)::INTEGER AS days_since_last,
    max(pause)::INTEGER AS longest_pause
FROM raw_clients AS c LEFT JOIN paused AS o ON o.client_id = c.id
GROUP BY c.id, name
