-- Each raw carrier value with its normalized name and row count across both exports.
WITH raw AS (SELECT carrier FROM inapp_events UNION ALL SELECT carrier FROM app_installs)
SELECT carrier AS raw_carrier,
       lower(CASE WHEN carrier IN ('VN VINAPHONE', 'VN Vietnamobile', 'VN MobiFone') THEN substr(carrier, 4)
                  WHEN carrier IS NULL THEN 'null' ELSE carrier END) AS carrier,
       COUNT(*) AS rows
FROM raw GROUP BY ALL
