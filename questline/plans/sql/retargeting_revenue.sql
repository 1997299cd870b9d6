-- Payments credited to the retargeting campaign that last brought the player back, at most 720 hours before.
WITH
app_rows AS (
  SELECT game_code, report_platform, event_time, media_source, campaign,
         CASE WHEN json_valid(event_value) THEN CAST(event_value AS JSON) END AS p
  FROM (SELECT * FROM retarget_events)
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
  FROM (SELECT * FROM web_retarget_events) w JOIN games g ON g.web_bundle_id = w.bundle_id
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
returns AS (
  SELECT DISTINCT game_code, user_id, event_at,
         CASE WHEN media_source IS NULL OR media_source IN ('', 'null') THEN 'unknown' ELSE media_source END AS media_source,
         CASE WHEN campaign IS NULL OR campaign IN ('', 'nan') THEN 'unknown' ELSE campaign END AS campaign
  FROM named
),
payments AS (
  SELECT DISTINCT TransID, GameCode AS game_code, CAST(AccountID AS VARCHAR) AS user_id, TopupDate, COALESCE(TopupAmount, 0) * 500 AS revenue
  FROM topups
),
ranked AS (
  SELECT p.*, r.media_source, r.campaign, r.event_at,
         row_number() OVER (PARTITION BY p.TransID ORDER BY r.event_at DESC, r.media_source, r.campaign) AS place
  FROM payments p JOIN returns r ON r.game_code = p.game_code AND r.user_id = p.user_id AND r.event_at <= p.TopupDate
),
credited AS (SELECT * FROM ranked WHERE place = 1 AND TopupDate - event_at <= INTERVAL 720 HOURS),
paid AS (
  SELECT game_code, media_source, campaign, count(DISTINCT user_id) AS payers, count(*) AS payments, sum(revenue) AS revenue
  FROM credited GROUP BY ALL
),
reached AS (SELECT game_code, media_source, campaign, count(DISTINCT user_id) AS returned_players FROM returns GROUP BY ALL)
SELECT r.*, COALESCE(payers, 0) AS payers, COALESCE(payments, 0) AS payments, CAST(COALESCE(revenue, 0) AS BIGINT) AS revenue
FROM reached r LEFT JOIN paid USING (game_code, media_source, campaign)
