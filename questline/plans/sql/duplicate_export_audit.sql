-- Rows, distinct rows and exact repeats per daily export file.
WITH copies AS (SELECT *, COUNT(*) AS n FROM inapp_events GROUP BY ALL)
SELECT game_code, report_platform AS platform, traffic, export_date,
       CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(SUM(n) - COUNT(*) AS BIGINT) AS repeated
FROM copies GROUP BY game_code, report_platform, traffic, export_date
