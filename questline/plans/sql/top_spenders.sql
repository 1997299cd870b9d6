-- The hundred highest-spending accounts of each game (ties: smaller account id).
WITH tx AS (SELECT DISTINCT TransID, AccountID, GameCode, TopupAmount FROM topups),
spend AS (
  SELECT GameCode AS game_code, AccountID, CAST(SUM(COALESCE(TopupAmount, 0) * 500) AS BIGINT) AS revenue,
         COUNT(*) AS transactions
  FROM tx GROUP BY ALL
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY game_code ORDER BY revenue DESC, AccountID ASC) AS spend_rank FROM spend
)
SELECT game_code, CAST(spend_rank AS INTEGER) AS spend_rank, CAST(AccountID AS VARCHAR) AS account_id, revenue, transactions
FROM ranked WHERE spend_rank <= 100
