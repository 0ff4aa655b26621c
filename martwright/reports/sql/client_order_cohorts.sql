WITH members AS (
    SELECT id AS client_id, date_trunc('month', registration_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM raw_clients WHERE registration_date IS NOT NULL
)
SELECT cohort_month, datediff('month', cohort_month, date_trunc('month', order_date))::INTEGER AS month_number,
    cohort_size, count(DISTINCT client_id) AS ordering_clients, count(*) AS order_count,
    sum(amount)::DECIMAL(18, 2) AS total_spent
FROM raw_orders JOIN members USING (client_id) WHERE order_date IS NOT NULL GROUP BY ALL
