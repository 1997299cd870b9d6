-- Distinct installing devices per day, game, source, campaign, ad set and inferred platform.
WITH typed AS (
  SELECT i.game_code, i.report_platform AS platform, i.export_date,
         CASE WHEN contains(i.traffic, 'non-organic') THEN 'non-organic' ELSE 'organic' END AS campaign_type,
         i.media_source AS raw_source, i.campaign AS raw_campaign, i.adset AS raw_adset,
         i.carrier AS raw_carrier, i.state AS raw_state, i.country_code AS raw_country,
         i.event_time,
         i.event_name,
         i.event_revenue_currency,
         i.cost_model,
         i.cost_value,
         i.cost_currency,
         i.partner,
         i.channel,
         i.adset_id,
         i.city,
         i.ip,
         i.operator,
         i.install_id,
         i.advertising_id,
         i.idfa,
         i.idfv,
         i.android_id,
         i.imei,
         i.os_version,
         i.device_model,
         i.device_category,
         i.contributor_1_partner,
         i.contributor_1_media_source,
         i.contributor_1_campaign,
         i.contributor_1_touch_type,
         i.contributor_1_touch_time,
         i.contributor_2_partner,
         i.contributor_2_media_source,
         i.contributor_2_campaign,
         i.contributor_2_touch_type,
         i.contributor_2_touch_time,
         i.contributor_3_partner,
         i.contributor_3_media_source,
         i.contributor_3_campaign,
         i.contributor_3_touch_type,
         i.contributor_3_touch_time
  FROM app_installs i
),
cleaned AS (
  SELECT t.*,
    CASE WHEN campaign_type = 'organic' THEN 'organic'
         WHEN raw_source IN ('unknown', '', 'null') THEN 'unknown' ELSE raw_source END AS media_source,
    CASE WHEN campaign_type = 'organic' THEN 'organic' ELSE raw_campaign END AS campaign,
    CASE WHEN campaign_type = 'organic' THEN 'organic' ELSE raw_adset END AS adset,
    lower(CASE WHEN raw_carrier IN ('VN VINAPHONE', 'VN Vietnamobile', 'VN MobiFone') THEN substr(raw_carrier, 4)
               WHEN raw_carrier IS NULL THEN 'null' ELSE raw_carrier END) AS carrier,
    CASE WHEN raw_state IS NULL THEN NULL
         WHEN length(raw_state) > 3 THEN
           replace(replace(replace(replace(replace(replace(replace(raw_state,
             'Djong', 'Dong'), 'Djinh', 'Dinh'), ' Province', ''), ' City', ''), 'Hanoi', 'Ha Noi'), 'Haiphong', 'Hai Phong'), 'Djak', 'Dak')
         ELSE COALESCE((SELECT max(name) FROM places s WHERE s.kind = 'state' AND s.country_code = t.raw_country AND s.code = t.raw_state), 'unknown')
    END AS state,
    CASE WHEN raw_country IS NULL THEN NULL
         WHEN raw_country = 'Vietnam' THEN 'Viet Nam'
         WHEN length(raw_country) > 2 THEN raw_country
         ELSE COALESCE((SELECT max(name) FROM places c WHERE c.kind = 'country' AND c.code = t.raw_country), 'unknown')
    END AS country_code
  FROM typed t
),
ranked AS (
  SELECT *, CASE WHEN media_source = 'unknown' THEN 2 ELSE 1 END AS priority FROM cleaned
),
firsts AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY game_code, platform, campaign_type, export_date, install_id
                                 ORDER BY priority, event_time NULLS FIRST, event_name NULLS FIRST, event_revenue_currency NULLS FIRST, cost_model NULLS FIRST, cost_value NULLS FIRST, cost_currency NULLS FIRST, partner NULLS FIRST, media_source NULLS FIRST, channel NULLS FIRST, campaign NULLS FIRST, adset NULLS FIRST, adset_id NULLS FIRST, country_code NULLS FIRST, state NULLS FIRST, city NULLS FIRST, ip NULLS FIRST, operator NULLS FIRST, carrier NULLS FIRST, advertising_id NULLS FIRST, idfa NULLS FIRST, idfv NULLS FIRST, android_id NULLS FIRST, imei NULLS FIRST, os_version NULLS FIRST, device_model NULLS FIRST, device_category NULLS FIRST, contributor_1_partner NULLS FIRST, contributor_1_media_source NULLS FIRST, contributor_1_campaign NULLS FIRST, contributor_1_touch_type NULLS FIRST, contributor_1_touch_time NULLS FIRST, contributor_2_partner NULLS FIRST, contributor_2_media_source NULLS FIRST, contributor_2_campaign NULLS FIRST, contributor_2_touch_type NULLS FIRST, contributor_2_touch_time NULLS FIRST, contributor_3_partner NULLS FIRST, contributor_3_media_source NULLS FIRST, contributor_3_campaign NULLS FIRST, contributor_3_touch_type NULLS FIRST, contributor_3_touch_time NULLS FIRST) AS pick
    FROM ranked) WHERE pick = 1
),
staged AS (
  SELECT COALESCE(game_code, '') AS game_code, COALESCE(platform, '') AS platform, export_date, event_time, COALESCE(event_name, '') AS event_name, COALESCE(event_revenue_currency, '') AS event_revenue_currency, COALESCE(cost_model, '') AS cost_model, COALESCE(cost_value, '') AS cost_value, COALESCE(cost_currency, '') AS cost_currency, COALESCE(partner, '') AS partner, COALESCE(campaign_type, '') AS campaign_type, COALESCE(media_source, '') AS media_source, COALESCE(channel, '') AS channel, COALESCE(campaign, '') AS campaign, COALESCE(adset, '') AS adset, COALESCE(adset_id, '') AS adset_id, COALESCE(country_code, '') AS country_code, COALESCE(state, '') AS state, COALESCE(city, '') AS city, COALESCE(ip, '') AS ip, COALESCE(operator, '') AS operator, COALESCE(carrier, '') AS carrier, COALESCE(install_id, '') AS install_id, COALESCE(advertising_id, '') AS advertising_id, COALESCE(idfa, '') AS idfa, COALESCE(idfv, '') AS idfv, COALESCE(android_id, '') AS android_id, COALESCE(imei, '') AS imei, COALESCE(os_version, '') AS os_version, COALESCE(device_model, '') AS device_model, COALESCE(device_category, '') AS device_category, COALESCE(contributor_1_partner, '') AS contributor_1_partner, COALESCE(contributor_1_media_source, '') AS contributor_1_media_source, COALESCE(contributor_1_campaign, '') AS contributor_1_campaign, COALESCE(contributor_1_touch_type, '') AS contributor_1_touch_type, COALESCE(contributor_1_touch_time, '') AS contributor_1_touch_time, COALESCE(contributor_2_partner, '') AS contributor_2_partner, COALESCE(contributor_2_media_source, '') AS contributor_2_media_source, COALESCE(contributor_2_campaign, '') AS contributor_2_campaign, COALESCE(contributor_2_touch_type, '') AS contributor_2_touch_type, COALESCE(contributor_2_touch_time, '') AS contributor_2_touch_time, COALESCE(contributor_3_partner, '') AS contributor_3_partner, COALESCE(contributor_3_media_source, '') AS contributor_3_media_source, COALESCE(contributor_3_campaign, '') AS contributor_3_campaign, COALESCE(contributor_3_touch_type, '') AS contributor_3_touch_type, COALESCE(contributor_3_touch_time, '') AS contributor_3_touch_time
  FROM firsts
)
SELECT game_code, CAST(event_time AS DATE) AS install_date, media_source,
       CASE WHEN campaign IN ('', 'nan') THEN 'unknown' ELSE campaign END AS campaign,
       CASE WHEN adset IN ('', 'nan') THEN 'unknown' ELSE adset END AS adset,
       CASE WHEN advertising_id <> '' THEN 'android' WHEN idfa <> '' OR idfv <> '' THEN 'ios' ELSE 'other' END AS platform,
       COUNT(DISTINCT install_id) AS install
FROM staged GROUP BY ALL
