-- Web login rows of each game's bundle with player, character and login method.
WITH rows AS (
  SELECT g.game_code, w.*, CASE WHEN json_valid(w.event_value) THEN CAST(w.event_value AS JSON) END AS p
  FROM web_events w JOIN games g ON w.bundle_id = g.web_bundle_id
  WHERE w.event_name IN ('af_login', 'af_login_fail', 'af_web_login', 'af_h5_login_fail')
)
SELECT game_code, COALESCE(event_name, '') AS event_name, COALESCE(event_time, '') AS event_time,
       COALESCE(event_value, '') AS event_value, COALESCE(bundle_id, '') AS bundle_id,
       COALESCE(customer_user_id, '') AS customer_user_id, COALESCE(media_source, '') AS media_source,
       COALESCE(campaign, '') AS campaign, COALESCE(install_id, '') AS install_id, COALESCE(af_web_id, '') AS af_web_id,
       COALESCE(idfa, '') AS idfa, COALESCE(idfv, '') AS idfv, COALESCE(advertising_id, '') AS advertising_id,
       COALESCE(user_agent, '') AS user_agent, dt,
       COALESCE(json_extract_string(p, '$.af_fid'), '') AS user_id,
       COALESCE(json_extract_string(p, '$.af_character_id'), '') AS character_id,
       COALESCE(json_extract_string(p, '$.af_login_method'), '') AS login_method
FROM rows
