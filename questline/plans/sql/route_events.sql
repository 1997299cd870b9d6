-- Rows per event family, game and export day; a row may fall in several families.
WITH flagged AS (
  SELECT game_code, export_date,
         event_name IN ('af_login', 'af_login_fail', 'af_web_login', 'af_h5_login_fail') AS login,
         event_name IN ('af_start_iap', 'af_pay_fail', 'af_pay_success', 'af_pay_notyet_success',
                        'af_h5_pay_notyet_success', 'af_h5_start_iap', 'af_h5_pay_success') AS purchase,
         starts_with(event_name, 'af_lev_') AS level,
         starts_with(event_name, 'af_vip_level_') AS vip_level,
         event_name = 'af_tutorial_completed' AS tutorial,
         event_name IN ('af_registration', 'af_login', 'af_play_now', 'af_play_game') AS registration
  FROM inapp_events
),
families AS (
  SELECT 'login' AS family, game_code, export_date FROM flagged WHERE login
  UNION ALL SELECT 'purchase', game_code, export_date FROM flagged WHERE purchase
  UNION ALL SELECT 'level', game_code, export_date FROM flagged WHERE level
  UNION ALL SELECT 'vip_level', game_code, export_date FROM flagged WHERE vip_level
  UNION ALL SELECT 'tutorial', game_code, export_date FROM flagged WHERE tutorial
  UNION ALL SELECT 'registration', game_code, export_date FROM flagged WHERE registration
  UNION ALL SELECT 'unrouted', game_code, export_date FROM flagged
    WHERE NOT (login OR purchase OR level OR vip_level OR tutorial OR registration)
)
SELECT family, game_code, export_date, COUNT(*) AS rows FROM families GROUP BY ALL
