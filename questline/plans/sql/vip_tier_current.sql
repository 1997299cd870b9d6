-- Lifetime revenue, transactions, last purchase day and VIP tier per paying account.
WITH tx AS (SELECT DISTINCT * FROM topups),
totals AS (
  SELECT CAST(AccountID AS VARCHAR) AS account_id, GameCode AS game_code,
         CAST(SUM(COALESCE(TopupAmount, 0) * 500) AS BIGINT) AS total_revenue,
         CAST(COUNT(*) AS BIGINT) AS total_transaction,
         MAX(CAST(TopupDate AS DATE)) AS last_topup_date
  FROM tx GROUP BY ALL
)
SELECT t.*, CAST(COALESCE(len(list_filter(g.vip_thresholds, lambda x: x <= t.total_revenue)), 0) AS INTEGER) AS vip_level
FROM totals t LEFT JOIN games g USING (game_code)
