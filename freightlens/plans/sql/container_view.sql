-- One row per (shipment, equipment number) of the distinct in-scope tracker rows.
WITH s AS (
  SELECT DISTINCT shipment_id, equipment_details AS t FROM tracker
  WHERE created >= DATE '2025-05-01' AND job_no IS NOT NULL AND job_no <> '' AND operational_status IS NOT NULL
    AND upper(trim(operational_status)) <> 'CANCELLED' AND line_of_business IS NOT NULL AND line_of_business <> ''
    AND split_part(upper(line_of_business), ' ', 1) <> 'CONTRACT'),
l AS (SELECT shipment_id,
        CASE WHEN json_valid(t) AND json_type(t::JSON) = 'ARRAY'
             THEN from_json(t::JSON, '[{"equipment_no":"VARCHAR","container_type":"VARCHAR","weight":"DECIMAL(18,4)","volume":"DECIMAL(18,4)","packages":"INTEGER"}]')
             WHEN json_valid(t) AND json_type(t::JSON) = 'OBJECT'
             THEN [from_json(t::JSON, '{"equipment_no":"VARCHAR","container_type":"VARCHAR","weight":"DECIMAL(18,4)","volume":"DECIMAL(18,4)","packages":"INTEGER"}')]
        END AS items FROM s),
e AS (SELECT shipment_id, unnest(items) AS x FROM l)
SELECT shipment_id, x.equipment_no AS equipment_no, min(x.container_type) AS container_type, max(x.weight) AS weight,
       max(x.volume) AS volume, max(x.packages) AS packages
FROM e WHERE x.equipment_no IS NOT NULL AND x.equipment_no <> ''
GROUP BY shipment_id, x.equipment_no
