SELECT months.account_id, month_start,
       count(*) FILTER (priority = 1) AS p1_open,
       count(*) FILTER (priority = 2) AS p2_open,
       count(*) FILTER (priority = 3) AS p3_open,
       3 * p1_open + 2 * p2_open + p3_open AS weighted_tickets,
       greatest(100 - 10 * weighted_tickets, 0)::DOUBLE AS stability_score
FROM $active_contracts_monthly AS months
LEFT JOIN support_tickets AS tickets
  ON tickets.account_id = months.account_id AND opened_on <= last_day(month_start)
 AND coalesce(closed_on, DATE '9999-12-31') > last_day(month_start)
GROUP BY months.account_id, month_start
