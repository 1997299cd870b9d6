-- Attribution labels and first-touch priority of every in-app row.
WITH r AS (
  SELECT game_code, report_platform AS platform, export_date, install_id, event_time,
         CASE WHEN contains(traffic, 'non-organic') THEN 'non-organic' ELSE 'organic' END AS campaign_type,
         media_source, campaign, adset
  FROM inapp_events
),
labelled AS (
  SELECT game_code, platform, export_date, install_id, event_time, campaign_type,
         CASE WHEN campaign_type = 'organic' THEN 'organic'
              WHEN media_source IN ('unknown', '', 'null') THEN 'unknown' ELSE media_source END AS media_source,
         CASE WHEN campaign_type = 'organic' THEN 'organic' ELSE campaign END AS campaign,
         CASE WHEN campaign_type = 'organic' THEN 'organic' ELSE adset END AS adset
  FROM r
)
SELECT *, CAST(CASE WHEN media_source = 'unknown' THEN 2 ELSE 1 END AS INTEGER) AS priority FROM labelled
