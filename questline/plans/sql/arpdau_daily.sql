-- Active accounts, payers, revenue and revenue per active account per game and day.
WITH tx AS (SELECT DISTINCT * FROM topups),
active AS (
  SELECT GameCode AS game_code, CAST(LoginDate AS DATE) AS day, COUNT(DISTINCT AccountID) AS active_accounts
  FROM login_log GROUP BY ALL
),
paid AS (
  SELECT GameCode AS game_code, CAST(TopupDate AS DATE) AS day, COUNT(DISTINCT AccountID) AS payers,
         CAST(SUM(COALESCE(TopupAmount, 0) * 500) AS BIGINT) AS revenue
  FROM tx GROUP BY ALL
)
SELECT COALESCE(a.game_code, p.game_code) AS game_code, COALESCE(a.day, p.day) AS day,
       COALESCE(a.active_accounts, 0) AS active_accounts, COALESCE(p.payers, 0) AS payers,
       COALESCE(p.revenue, 0) AS revenue,
       CASE WHEN COALESCE(a.active_accounts, 0) > 0 THEN COALESCE(p.revenue, 0) / a.active_accounts END AS arpdau
FROM active a FULL OUTER JOIN paid p ON a.game_code = p.game_code AND a.day = p.day
