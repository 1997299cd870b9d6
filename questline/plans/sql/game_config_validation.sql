-- Whether each game can run its android, ios and web jobs, with the first unmet need.
WITH checks AS (
  SELECT game_code, 'android' AS platform,
         CASE WHEN COALESCE(android_app_id, '') = '' THEN 'missing android_app_id' ELSE '' END AS problem FROM games
  UNION ALL
  SELECT game_code, 'ios', CASE WHEN COALESCE(ios_app_id, '') = '' THEN 'missing ios_app_id' ELSE '' END FROM games
  UNION ALL
  SELECT game_code, 'web',
         CASE WHEN COALESCE(is_web, 0) <> 1 THEN 'not a web game'
              WHEN COALESCE(web_bundle_id, '') = '' THEN 'missing web_bundle_id'
              WHEN COALESCE(feed_bucket, '') = '' THEN 'missing feed_bucket' ELSE '' END FROM games
)
SELECT game_code, platform, problem = '' AS runnable, problem FROM checks
