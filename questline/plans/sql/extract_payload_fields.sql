-- Six payload fields per in-app row, read by report platform.
WITH e AS (
  SELECT game_code, install_id, event_name, event_time, report_platform AS platform,
         CASE WHEN json_valid(event_value) THEN CAST(event_value AS JSON) END AS p
  FROM inapp_events
),
levels AS (
  SELECT *,
         CASE json_type(p, '$.af_content')
              WHEN 'OBJECT' THEN json_extract(p, '$.af_content')
              WHEN 'VARCHAR' THEN CASE WHEN json_valid(json_extract_string(p, '$.af_content'))
                                       THEN CAST(json_extract_string(p, '$.af_content') AS JSON) END
         END AS content,
         CASE WHEN json_type(p, '$.af_content') = 'VARCHAR' AND json_valid(json_extract_string(p, '$.af_content'))
              THEN CAST(json_extract_string(p, '$.af_content') AS JSON) END AS content_text,
         CASE WHEN json_type(p, '$.af_ext') = 'VARCHAR' AND json_valid(json_extract_string(p, '$.af_ext'))
              THEN CAST(json_extract_string(p, '$.af_ext') AS JSON) END AS ext_text
  FROM e
),
nested AS (
  SELECT *,
         CASE WHEN json_type(content, '$.af_extra_data') = 'VARCHAR' AND json_valid(json_extract_string(content, '$.af_extra_data'))
              THEN CAST(json_extract_string(content, '$.af_extra_data') AS JSON) END AS extra_text
  FROM levels
)
SELECT game_code, install_id, event_name, event_time, platform,
  COALESCE(CASE platform
    WHEN 'ios' THEN json_extract_string(p, '$.user_id')
    WHEN 'android' THEN CASE WHEN json_type(p, '$.af_fid') IS NOT NULL THEN json_extract_string(p, '$.af_fid')
                             ELSE json_extract_string(content, '$.user_id') END
    ELSE json_extract_string(p, '$.af_fid') END, '') AS user_id,
  COALESCE(CASE platform
    WHEN 'ios' THEN CASE WHEN json_type(p, '$.server_id') IS NOT NULL THEN json_extract_string(p, '$.server_id')
                         ELSE json_extract_string(p, '$.af_server_id') END
    WHEN 'android' THEN CASE WHEN json_type(p, '$.af_server_id') IS NOT NULL THEN json_extract_string(p, '$.af_server_id')
                             ELSE json_extract_string(content, '$.server_id') END
    ELSE json_extract_string(p, '$.af_server_id') END, '') AS server_id,
  COALESCE(CASE platform
    WHEN 'ios' THEN CASE WHEN json_type(p, '$.character_id') IS NOT NULL THEN json_extract_string(p, '$.character_id')
                         ELSE json_extract_string(p, '$.af_character_id') END
    WHEN 'android' THEN CASE WHEN json_type(p, '$.af_character_id') IS NOT NULL THEN json_extract_string(p, '$.af_character_id')
                             ELSE json_extract_string(content, '$.character_id') END
    ELSE json_extract_string(p, '$.af_character_id') END, '') AS character_id,
  COALESCE(CASE platform
    WHEN 'ios' THEN json_extract_string(p, '$.server_name')
    WHEN 'android' THEN json_extract_string(extra_text, '$.server_name')
    ELSE json_extract_string(p, '$.af_server_name') END, '') AS server_name,
  COALESCE(CASE platform
    WHEN 'ios' THEN json_extract_string(p, '$.mobile_carrier')
    WHEN 'android' THEN json_extract_string(content_text, '$.mobile_carrier')
    ELSE json_extract_string(p, '$.af_mobile_carrier') END, '') AS mobile_carrier,
  COALESCE(CASE platform
    WHEN 'ios' THEN json_extract_string(ext_text, '$.login_method')
    ELSE json_extract_string(p, '$.af_login_method') END, '') AS login_method
FROM nested
