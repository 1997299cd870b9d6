-- The registry after merging export days in order: the best touch of the earliest day with a known source, else of the first day.
WITH e AS (
  SELECT i.*, CASE WHEN json_valid(i.event_value) THEN CAST(i.event_value AS JSON) END AS p
  FROM inapp_events i
  WHERE i.event_name IN ('af_registration', 'af_login', 'af_play_now', 'af_play_game')
),
fields AS (
  SELECT *,
    CASE json_type(p, '$.af_content')
         WHEN 'OBJECT' THEN json_extract(p, '$.af_content')
         WHEN 'VARCHAR' THEN CASE WHEN json_valid(json_extract_string(p, '$.af_content'))
                                  THEN CAST(json_extract_string(p, '$.af_content') AS JSON) END
    END AS content
  FROM e
),
players AS (
  SELECT *,
    COALESCE(CASE report_platform
      WHEN 'ios' THEN json_extract_string(p, '$.user_id')
      WHEN 'android' THEN CASE WHEN json_type(p, '$.af_fid') IS NOT NULL THEN json_extract_string(p, '$.af_fid')
                               ELSE json_extract_string(content, '$.user_id') END
      ELSE json_extract_string(p, '$.af_fid') END, '') AS user_id,
    COALESCE(CASE report_platform
      WHEN 'ios' THEN CASE WHEN json_type(p, '$.character_id') IS NOT NULL THEN json_extract_string(p, '$.character_id')
                           ELSE json_extract_string(p, '$.af_character_id') END
      WHEN 'android' THEN CASE WHEN json_type(p, '$.af_character_id') IS NOT NULL THEN json_extract_string(p, '$.af_character_id')
                               ELSE json_extract_string(content, '$.character_id') END
      ELSE json_extract_string(p, '$.af_character_id') END, '') AS character_id,
    CASE WHEN contains(traffic, 'non-organic') THEN 'non-organic' ELSE 'organic' END AS ctype
  FROM fields
),
cleaned AS (
  SELECT game_code, export_date, user_id, character_id,
    install_time, event_time, event_name, event_value, event_revenue_currency, platform, app_id, ip, city, cost_model, cost_value, cost_currency, attributed_touch_time, partner, operator, install_id, customer_user_id, device_type, os_version, device_model, device_category,
    ctype AS campaign_type,
    CASE WHEN ctype = 'organic' THEN 'organic' WHEN media_source IN ('unknown', '', 'null') THEN 'unknown' ELSE media_source END AS media_source,
    CASE WHEN ctype = 'organic' THEN 'organic' ELSE campaign END AS campaign,
    CASE WHEN ctype = 'organic' THEN 'organic' ELSE adset END AS adset,
    lower(CASE WHEN carrier IN ('VN VINAPHONE', 'VN Vietnamobile', 'VN MobiFone') THEN substr(carrier, 4)
               WHEN carrier IS NULL THEN 'null' ELSE carrier END) AS carrier,
    CASE WHEN state IS NULL THEN NULL
         WHEN length(state) > 3 THEN
           replace(replace(replace(replace(replace(replace(replace(state,
             'Djong', 'Dong'), 'Djinh', 'Dinh'), ' Province', ''), ' City', ''), 'Hanoi', 'Ha Noi'), 'Haiphong', 'Hai Phong'), 'Djak', 'Dak')
         ELSE COALESCE((SELECT max(name) FROM places s WHERE s.kind = 'state' AND s.country_code = players.country_code AND s.code = players.state), 'unknown')
    END AS state,
    CASE WHEN country_code IS NULL THEN NULL
         WHEN country_code = 'Vietnam' THEN 'Viet Nam'
         WHEN length(country_code) > 2 THEN country_code
         ELSE COALESCE((SELECT max(name) FROM places c WHERE c.kind = 'country' AND c.code = players.country_code), 'unknown')
    END AS country_code,
    CASE WHEN region IS NULL THEN NULL
         WHEN length(region) > 2 THEN region
         ELSE COALESCE((SELECT max(name) FROM places c WHERE c.kind = 'continent' AND c.code = players.region), 'unknown')
    END AS region
  FROM players
  WHERE user_id NOT IN ('', 'unknown', 'null')
),
filled AS (
  SELECT export_date, CASE WHEN media_source = 'unknown' THEN 2 ELSE 1 END AS priority,
    COALESCE(game_code, '') AS game_code, COALESCE(user_id, '') AS user_id, install_time, event_time, COALESCE(event_name, '') AS event_name, COALESCE(event_value, '') AS event_value, COALESCE(event_revenue_currency, '') AS event_revenue_currency, COALESCE(media_source, '') AS media_source, COALESCE(campaign, '') AS campaign, COALESCE(adset, '') AS adset, COALESCE(carrier, '') AS carrier, COALESCE(platform, '') AS platform, COALESCE(app_id, '') AS app_id, COALESCE(ip, '') AS ip, COALESCE(city, '') AS city, COALESCE(cost_model, '') AS cost_model, COALESCE(cost_value, '') AS cost_value, COALESCE(cost_currency, '') AS cost_currency, attributed_touch_time, COALESCE(partner, '') AS partner, COALESCE(campaign_type, '') AS campaign_type, COALESCE(region, '') AS region, COALESCE(country_code, '') AS country_code, COALESCE(state, '') AS state, COALESCE(operator, '') AS operator, COALESCE(install_id, '') AS install_id, COALESCE(customer_user_id, '') AS customer_user_id, COALESCE(device_type, '') AS device_type, COALESCE(os_version, '') AS os_version, COALESCE(device_model, '') AS device_model, COALESCE(device_category, '') AS device_category, COALESCE(character_id, '') AS character_id
  FROM cleaned
)
SELECT game_code, user_id, install_time, event_time, event_name, event_value, event_revenue_currency, media_source, campaign, adset, carrier, platform, app_id, ip, city, cost_model, cost_value, cost_currency, attributed_touch_time, partner, campaign_type, region, country_code, state, operator, install_id, customer_user_id, device_type, os_version, device_model, device_category, character_id FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY game_code, user_id ORDER BY priority, export_date, event_time NULLS FIRST, install_time NULLS FIRST, event_name NULLS FIRST, event_value NULLS FIRST, event_revenue_currency NULLS FIRST, media_source NULLS FIRST, campaign NULLS FIRST, adset NULLS FIRST, carrier NULLS FIRST, platform NULLS FIRST, app_id NULLS FIRST, ip NULLS FIRST, city NULLS FIRST, cost_model NULLS FIRST, cost_value NULLS FIRST, cost_currency NULLS FIRST, attributed_touch_time NULLS FIRST, partner NULLS FIRST, campaign_type NULLS FIRST, region NULLS FIRST, country_code NULLS FIRST, state NULLS FIRST, operator NULLS FIRST, install_id NULLS FIRST, customer_user_id NULLS FIRST, device_type NULLS FIRST, os_version NULLS FIRST, device_model NULLS FIRST, device_category NULLS FIRST, character_id NULLS FIRST) AS pick FROM filled
) WHERE pick = 1
