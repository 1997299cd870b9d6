-- Distinct logins per account, game, OS code and day.
SELECT CAST(AccountID AS VARCHAR) AS account_id,
       GameCode AS game_code,
       OSType AS os_type,
       CASE OSType WHEN 1 THEN 'android' WHEN 2 THEN 'ios' WHEN 3 THEN 'web' ELSE 'other' END AS platform,
       CAST(LoginDate AS DATE) AS login_date,
       COUNT(DISTINCT LogID) AS number_login
FROM login_log
GROUP BY ALL
