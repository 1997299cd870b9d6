-- Distinct active accounts per game, day and platform, plus 'all'.
WITH l AS (
  SELECT GameCode AS game_code, CAST(LoginDate AS DATE) AS login_date,
         CASE OSType WHEN 1 THEN 'android' WHEN 2 THEN 'ios' WHEN 3 THEN 'web' ELSE 'other' END AS platform,
         AccountID
  FROM login_log
)
SELECT game_code, login_date, platform, COUNT(DISTINCT AccountID) AS active_accounts FROM l GROUP BY ALL
UNION ALL
SELECT game_code, login_date, 'all', COUNT(DISTINCT AccountID) FROM l GROUP BY ALL
