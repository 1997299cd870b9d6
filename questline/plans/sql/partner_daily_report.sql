-- The published partner report: staged rows, game first, in mart column order.
WITH typed AS (
  SELECT game_code, platform, delivery_date,
         CASE WHEN regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(report_date AS DATE) END AS report_date,
         COALESCE(agency_pmd_af_prt, '') AS partner,
         COALESCE(media_source_pid, '') AS media_source,
         COALESCE(campaign_c, '') AS campaign,
         COALESCE(CASE WHEN regexp_full_match(impressions, '[+-]?[0-9]+') THEN TRY_CAST(impressions AS INTEGER) END, 0)::BIGINT AS impressions,
         COALESCE(CASE WHEN regexp_full_match(clicks, '[+-]?[0-9]+') THEN TRY_CAST(clicks AS INTEGER) END, 0)::BIGINT AS clicks,
         COALESCE(CASE WHEN regexp_full_match(ctr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(ctr AS DOUBLE) END, 0) AS ctr,
         COALESCE(CASE WHEN regexp_full_match(installs, '[+-]?[0-9]+') THEN TRY_CAST(installs AS INTEGER) END, 0)::BIGINT AS installs,
         COALESCE(CASE WHEN regexp_full_match(conversion_rate, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(conversion_rate AS DOUBLE) END, 0) AS conversion_rate,
         COALESCE(CASE WHEN regexp_full_match(sessions, '[+-]?[0-9]+') THEN TRY_CAST(sessions AS INTEGER) END, 0)::BIGINT AS sessions,
         COALESCE(CASE WHEN regexp_full_match(loyal_users, '[+-]?[0-9]+') THEN TRY_CAST(loyal_users AS INTEGER) END, 0)::BIGINT AS loyal_users,
         COALESCE(CASE WHEN regexp_full_match(loyal_users_installs, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(loyal_users_installs AS DOUBLE) END, 0) AS loyal_users_installs_rate,
         COALESCE(CASE WHEN regexp_full_match(total_revenue, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(total_revenue AS DOUBLE) END, 0) AS total_revenue,
         COALESCE(CASE WHEN regexp_full_match(total_cost, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(total_cost AS DOUBLE) END, 0) AS total_cost,
         COALESCE(CASE WHEN regexp_full_match(roi, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(roi AS DOUBLE) END, 0) AS roi,
         COALESCE(CASE WHEN regexp_full_match(arpu, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(arpu AS DOUBLE) END, 0) AS arpu,
         COALESCE(CASE WHEN regexp_full_match(average_ecpi, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(average_ecpi AS DOUBLE) END, 0) AS average_ecpi
  FROM partner_reports
),
cleaned AS (
  SELECT * REPLACE (
           CASE WHEN media_source = 'Organic' THEN 'organic' ELSE media_source END AS media_source,
           CASE WHEN media_source = 'Organic' THEN 'organic' ELSE campaign END AS campaign)
  FROM typed
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY game_code, report_date, partner, media_source, campaign, platform
           ORDER BY delivery_date DESC, impressions DESC, clicks DESC, ctr DESC, installs DESC, conversion_rate DESC,
                    sessions DESC, loyal_users DESC, loyal_users_installs_rate DESC, total_revenue DESC, total_cost DESC,
                    roi DESC, arpu DESC, average_ecpi DESC) AS pick
  FROM cleaned
)
SELECT game_code, report_date, partner, media_source, campaign, platform, impressions, clicks, ctr, installs,
       conversion_rate, sessions, loyal_users, loyal_users_installs_rate, total_revenue, total_cost, roi, arpu, average_ecpi
FROM ranked WHERE pick = 1
