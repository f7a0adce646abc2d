SELECT monthly.raw_trend_score::BIGINT AS monthly_score, daily.raw_trend_score::BIGINT AS daily_score,
       count(*) AS account_count, count(*) / sum(count(*)) OVER () AS account_share
FROM $engagement_trend AS monthly JOIN $daily_trend AS daily USING (account_id)
GROUP BY 1, 2
