-- Assisting touches and assisted devices per network and touch type.
WITH slots AS (
  SELECT game_code, install_id, contributor_1_media_source AS media_source, contributor_1_touch_type AS touch_type FROM app_installs
  UNION ALL SELECT game_code, install_id, contributor_2_media_source, contributor_2_touch_type FROM app_installs
  UNION ALL SELECT game_code, install_id, contributor_3_media_source, contributor_3_touch_type FROM app_installs
)
SELECT game_code, media_source, COALESCE(touch_type, '') AS touch_type, COUNT(*) AS assists,
       COUNT(DISTINCT install_id) AS installs_assisted
FROM slots WHERE COALESCE(media_source, '') <> ''
GROUP BY game_code, media_source, COALESCE(touch_type, '')
