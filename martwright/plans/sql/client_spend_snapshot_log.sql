WITH early_orders AS (
    SELECT * FROM raw_orders WHERE order_date < DATE '2026-01-01'
), earlier AS (
    WITH raw_orders AS (FROM early_orders) SELECT * FROM {client_spend_report}
)
SELECT TIMESTAMP '2026-04-01' AS generated_at, later.*, true AS is_latest, earlier.total_spent AS previous_total
FROM {client_spend_report} AS later LEFT JOIN earlier ON earlier.client_name IS NOT DISTINCT FROM later.client_name
UNION ALL
SELECT TIMESTAMP '2026-01-01', *, false, NULL FROM earlier
