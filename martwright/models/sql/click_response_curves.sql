SELECT platform, type, count(*) AS fact_count, regr_intercept(ln(clicks), ln(cost)) AS intercept,
    regr_slope(ln(clicks), ln(cost)) AS elasticity, regr_r2(ln(clicks), ln(cost)) AS r_squared
FROM dds_fact_advertising JOIN dds_campaigns AS c ON c.id = campaign_id
WHERE cost > 0 AND clicks > 0
GROUP BY platform, type HAVING count(DISTINCT cost) > 1 AND count(DISTINCT clicks) > 1
