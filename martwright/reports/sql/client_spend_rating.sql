SELECT *, rank() OVER by_spend AS spend_rank,
    CASE WHEN total_spent IS NOT NULL THEN sum(total_spent) OVER by_spend END::DECIMAL(18, 2) AS cumulative_spent,
    cumulative_spent::DOUBLE / nullif(sum(total_spent) OVER (), 0)::DOUBLE AS cumulative_share
FROM {client_spend_report}
WINDOW by_spend AS (ORDER BY total_spent DESC NULLS LAST)
