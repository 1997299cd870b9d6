-- Installs of the first and last delivery of each report row delivered at least twice.
WITH typed AS (
  SELECT game_code, platform,
         CASE WHEN regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(report_date AS DATE) END AS report_date,
         agency_pmd_af_prt AS partner, media_source_pid AS media_source, campaign_c AS campaign, delivery_date,
         CASE WHEN regexp_full_match(installs, '[+-]?[0-9]+') THEN TRY_CAST(installs AS INTEGER) END AS installs
  FROM partner_reports
),
grouped AS (
  SELECT game_code, platform, report_date, partner, media_source, campaign,
         COUNT(*) AS deliveries, MIN(delivery_date) AS first_delivery, MAX(delivery_date) AS last_delivery
  FROM typed GROUP BY ALL HAVING COUNT(*) >= 2
)
SELECT g.*, f.installs AS first_installs, l.installs AS last_installs, l.installs - f.installs AS installs_change
FROM grouped g
JOIN typed f ON f.game_code = g.game_code AND f.platform = g.platform AND f.report_date IS NOT DISTINCT FROM g.report_date
  AND f.partner IS NOT DISTINCT FROM g.partner AND f.media_source IS NOT DISTINCT FROM g.media_source
  AND f.campaign IS NOT DISTINCT FROM g.campaign AND f.delivery_date = g.first_delivery
JOIN typed l ON l.game_code = g.game_code AND l.platform = g.platform AND l.report_date IS NOT DISTINCT FROM g.report_date
  AND l.partner IS NOT DISTINCT FROM g.partner AND l.media_source IS NOT DISTINCT FROM g.media_source
  AND l.campaign IS NOT DISTINCT FROM g.campaign AND l.delivery_date = g.last_delivery
