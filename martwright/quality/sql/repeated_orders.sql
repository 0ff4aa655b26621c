SELECT client_id, order_date, amount, count(*) AS order_count, min(id) AS first_order_id,
    (sum(amount) - amount)::DECIMAL(18, 2) AS surplus_amount
FROM raw_orders WHERE client_id IS NOT NULL AND order_date IS NOT NULL AND amount IS NOT NULL
GROUP BY client_id, order_date, amount HAVING order_count > 1
