-- The row's spend divided by its leads, rounded half away from zero in whole cents.
SELECT (
    sign(spend) * sign(leads) * ((abs(spend::DECIMAL(30, 2) * 200)::HUGEINT + abs(leads)) // nullif(2 * abs(leads), 0))
)::DECIMAL(30, 0) * 0.01
