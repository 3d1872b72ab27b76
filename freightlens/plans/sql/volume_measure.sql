-- First present volume figure per shipment.
SELECT shipment_id,
  CAST(COALESCE(air_weight, part_load_weight, trucks, teu, lcl_volume, project_volume, 0) AS DECIMAL(18,4)) AS value,
  CASE WHEN air_weight IS NOT NULL THEN 'air_weight' WHEN part_load_weight IS NOT NULL THEN 'part_load_weight'
       WHEN trucks IS NOT NULL THEN 'trucks' WHEN teu IS NOT NULL THEN 'teu' WHEN lcl_volume IS NOT NULL THEN 'lcl_volume'
       WHEN project_volume IS NOT NULL THEN 'project_volume' ELSE 'NA' END AS source
FROM shipments
