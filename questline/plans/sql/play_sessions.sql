-- Play sessions: a player's app and web events with no gap over 30 minutes.
WITH
app_rows AS (
  SELECT game_code, report_platform, event_time, media_source, campaign,
         CASE WHEN json_valid(event_value) THEN CAST(event_value AS JSON) END AS p
  FROM (SELECT DISTINCT * FROM inapp_events UNION ALL BY NAME SELECT DISTINCT * FROM retarget_events)
),
app_content AS (
  SELECT *, CASE json_type(p, '$.af_content')
       WHEN 'OBJECT' THEN json_extract(p, '$.af_content')
       WHEN 'VARCHAR' THEN CASE WHEN json_valid(json_extract_string(p, '$.af_content'))
                                THEN CAST(json_extract_string(p, '$.af_content') AS JSON) END END AS content
  FROM app_rows
),
web_rows AS (
  SELECT g.game_code, w.event_time, w.media_source, w.campaign,
         CASE WHEN json_valid(w.event_value) THEN json_extract_string(w.event_value, '$.af_fid') END AS user_id
  FROM (SELECT DISTINCT * FROM web_events UNION ALL BY NAME SELECT DISTINCT * FROM web_retarget_events) w JOIN games g ON g.web_bundle_id = w.bundle_id
),
named AS (
  SELECT * FROM (
    SELECT game_code,
           CASE report_platform
             WHEN 'ios' THEN json_extract_string(p, '$.user_id')
             WHEN 'android' THEN CASE WHEN json_type(p, '$.af_fid') IS NOT NULL THEN json_extract_string(p, '$.af_fid')
                                      ELSE json_extract_string(content, '$.user_id') END
             ELSE json_extract_string(p, '$.af_fid') END AS user_id,
           event_time AS event_at, media_source, campaign, 1 AS app, 0 AS web
    FROM app_content
    UNION ALL
    SELECT game_code, user_id, TRY_CAST(substr(event_time, 1, 19) AS TIMESTAMP), media_source, campaign, 0, 1 FROM web_rows
  )
  WHERE user_id NOT IN ('', 'null', 'unknown') AND event_at IS NOT NULL
)
,
marked AS (
  SELECT *, CASE WHEN event_at - lag(event_at) OVER (PARTITION BY game_code, user_id ORDER BY event_at) <= INTERVAL 30 MINUTES THEN 0 ELSE 1 END AS opens
  FROM named
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY game_code, user_id ORDER BY event_at ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT game_code, user_id, min(event_at) AS session_start, max(event_at) AS session_end,
       CAST(sum(app) AS BIGINT) AS app_events, CAST(sum(web) AS BIGINT) AS web_events
FROM numbered
GROUP BY game_code, user_id, session
