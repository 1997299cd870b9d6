-- Login days, longest run of consecutive days and its first day per player and game.
WITH days AS (
  SELECT DISTINCT CAST(AccountID AS VARCHAR) AS account_id, GameCode AS game_code, CAST(LoginDate AS DATE) AS d
  FROM login_log
),
runs AS (
  SELECT account_id, game_code, d,
         d - CAST(ROW_NUMBER() OVER (PARTITION BY account_id, game_code ORDER BY d) AS INTEGER) AS run_key
  FROM days
),
lengths AS (
  SELECT account_id, game_code, run_key, COUNT(*) AS len, MIN(d) AS start FROM runs GROUP BY ALL
),
best AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id, game_code ORDER BY len DESC, start ASC) AS pick FROM lengths
)
SELECT b.account_id, b.game_code, CAST(t.login_days AS INTEGER) AS login_days, CAST(b.len AS INTEGER) AS longest_streak,
       b.start AS streak_start
FROM best b
JOIN (SELECT account_id, game_code, SUM(len) AS login_days FROM lengths GROUP BY ALL) t USING (account_id, game_code)
WHERE b.pick = 1
