-- Rows, late rows and largest lateness per game and export day.
SELECT game_code, export_date, COUNT(*) AS rows,
       CAST(SUM(CASE WHEN CAST(event_time AS DATE) < export_date THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(GREATEST(MAX(date_diff('day', CAST(event_time AS DATE), export_date)), 0) AS INTEGER) AS max_lateness_days
FROM inapp_events GROUP BY ALL
