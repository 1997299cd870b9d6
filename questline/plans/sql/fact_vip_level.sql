-- Daily and lifetime spend per account and game, with the VIP tier reached.
WITH tx AS (SELECT DISTINCT * FROM topups),
daily AS (
  SELECT CAST(AccountID AS VARCHAR) AS account_id, GameCode AS game_code, CAST(TopupDate AS DATE) AS topup_date,
         CAST(SUM(COALESCE(TopupAmount, 0) * 500) AS BIGINT) AS revenue_by_date,
         CAST(COUNT(*) AS BIGINT) AS transaction_by_date
  FROM tx GROUP BY ALL
),
running AS (
  SELECT *,
         CAST(SUM(revenue_by_date) OVER w AS BIGINT) AS total_revenue,
         CAST(SUM(transaction_by_date) OVER w AS BIGINT) AS total_transaction
  FROM daily
  WINDOW w AS (PARTITION BY account_id, game_code ORDER BY topup_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT r.account_id, r.game_code, r.topup_date, r.total_revenue, r.revenue_by_date, r.total_transaction,
       r.transaction_by_date,
       CAST(COALESCE(len(list_filter(g.vip_thresholds, lambda x: x <= r.total_revenue)), 0) AS INTEGER) AS current_vip_level
FROM running r LEFT JOIN games g USING (game_code)
