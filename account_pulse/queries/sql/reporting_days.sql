-- Every day of the reporting year.
SELECT DATE '2025-01-01' + number::INT AS day FROM range(365) AS days(number)
