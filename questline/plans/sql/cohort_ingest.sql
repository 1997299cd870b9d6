-- Cohort rows per (game, cohort day, source, campaign, ad set); the latest export wins.
WITH typed AS (
  SELECT game_code, export_date,
         CASE WHEN regexp_full_match(cohort_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(cohort_day AS DATE) END AS cohort_date,
         CASE WHEN COALESCE(media_source, '') = '' THEN 'unknown' ELSE media_source END AS media_source,
         CASE WHEN COALESCE(campaign, '') = '' THEN 'unknown' ELSE campaign END AS campaign,
         CASE WHEN COALESCE(adset_name, '') = '' THEN 'unknown' ELSE adset_name END AS adset,
         COALESCE(CASE WHEN regexp_full_match(users, '[+-]?[0-9]+') THEN TRY_CAST(users AS BIGINT) END, 0) AS users,
         COALESCE(CASE WHEN regexp_full_match(cost, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(cost AS DOUBLE) END, 0) AS cost,
         COALESCE(CASE WHEN regexp_full_match(average_ecpi, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(average_ecpi AS DOUBLE) END, 0) AS average_ecpi
  FROM cohort_exports
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY game_code, cohort_date, media_source, campaign, adset
                               ORDER BY export_date DESC, users DESC, cost DESC, average_ecpi DESC) AS pick
  FROM typed
)
SELECT game_code, cohort_date, media_source, campaign, adset, users, cost, average_ecpi FROM ranked WHERE pick = 1
