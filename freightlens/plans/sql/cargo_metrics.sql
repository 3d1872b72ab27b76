-- Weight, volume, packages and chargeable weight with air / other-mode preferences.
WITH t AS (SELECT *, split_part(service, '_', 1) AS mode,
             CASE WHEN json_valid(cargo) THEN json_extract(cargo, '$[0]') END AS c0,
             CASE WHEN json_valid(equipment_details) AND json_type(equipment_details) = 'OBJECT' THEN CAST(equipment_details AS JSON)
                  WHEN json_valid(equipment_details) THEN json_extract(equipment_details, '$[0]') END AS e0,
             CASE WHEN json_valid(co2) THEN co2 END AS co2j
           FROM tracker)
SELECT shipment_id, container_no, mode,
  CAST(CASE WHEN mode = 'AIR' THEN gross_weight ELSE COALESCE(container_weight, TRY_CAST(c0->>'$.gross_weight' AS DECIMAL(18,4)),
        TRY_CAST(e0->>'$.feed_weight' AS DECIMAL(18,4))) END AS DECIMAL(18,4)) AS weight,
  CAST(CASE WHEN mode = 'AIR' THEN gross_volume ELSE COALESCE(container_volume, TRY_CAST(c0->>'$.gross_volume' AS DECIMAL(18,4)),
        TRY_CAST(e0->>'$.feed_volume' AS DECIMAL(18,4))) END AS DECIMAL(18,4)) AS volume,
  CAST(CASE WHEN mode = 'AIR' THEN package_count ELSE COALESCE(container_packages, TRY_CAST(c0->>'$.package_count' AS INTEGER)) END AS INTEGER) AS packages,
  CAST(CASE WHEN mode = 'AIR' THEN chargeable_weight END AS DECIMAL(18,4)) AS chargeable,
  TRY_CAST(co2j->>'$.co2e' AS DOUBLE) AS co2e
FROM t
