-- The first and last day of each month of the reporting year.
SELECT day::DATE AS month_start, last_day(day) AS month_end
FROM generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS months(day)
