SELECT account_id, coalesce(COLUMNS('m[0-9]+'), 0) / 100 AS '\0'
FROM (SELECT account_id, strftime(usage_date, 'm%m') AS month, cents FROM $daily_cents)
PIVOT (sum(cents) FOR month IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12'))
