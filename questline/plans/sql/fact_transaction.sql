-- Daily revenue (500 per unit) and distinct transactions per account, game, package, payment and day.
WITH tx AS (SELECT DISTINCT * FROM topups)
SELECT CAST(AccountID AS VARCHAR) AS account_id,
       GameCode AS game_code,
       OSType AS os_type,
       COALESCE(lower(OsName), '') AS platform,
       COALESCE(PackageID, '') AS package_id,
       CAST(TopupDate AS DATE) AS topup_date,
       COALESCE(TopupDesc, '') AS topup_desc,
       COALESCE(PaymentType, '') AS payment_type,
       COALESCE(PaymentName, '') AS payment_name,
       CAST(SUM(COALESCE(TopupAmount, 0) * 500) AS BIGINT) AS revenue,
       COUNT(DISTINCT TransID) AS "transaction"
FROM tx
GROUP BY ALL
