-- Rows per inferred platform: installs by advertising ids, distinct logins by OS code.
SELECT 'install' AS kind,
       CASE WHEN COALESCE(advertising_id, '') <> '' THEN 'android'
            WHEN COALESCE(idfa, '') <> '' OR COALESCE(idfv, '') <> '' THEN 'ios'
            ELSE 'other' END AS platform,
       COUNT(*) AS rows
FROM app_installs GROUP BY ALL
UNION ALL
SELECT 'login', CASE OSType WHEN 1 THEN 'android' WHEN 2 THEN 'ios' WHEN 3 THEN 'web' ELSE 'other' END, COUNT(*)
FROM (SELECT DISTINCT LogID, OSType FROM login_log) GROUP BY ALL
