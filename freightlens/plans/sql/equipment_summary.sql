-- Container counts, TEU and the container, equipment and package-type lists of each order's document.
WITH d AS (SELECT fo_id, CASE WHEN json_valid(payload) THEN payload END AS j FROM freight_orders WHERE payload IS NOT NULL),
e AS (SELECT fo_id, j,
        CASE WHEN json_type(j, '$.equipment') = 'ARRAY' THEN from_json(j->'$.equipment', '["VARCHAR"]')
             WHEN json_type(j, '$.equipment') = 'VARCHAR' AND json_valid(j->>'$.equipment')
                  AND json_type((j->>'$.equipment')::JSON) = 'ARRAY'
             THEN from_json((j->>'$.equipment')::JSON, '["VARCHAR"]') END AS eq
      FROM d),
c AS (SELECT fo_id, j, eq,
        list_filter(eq, lambda x: contains(x, ' x 20 ft')) AS i20, list_filter(eq, lambda x: contains(x, ' x 40 ft')) AS i40,
        list_filter(list_transform(from_json(j->'$.equipment_details', '[{"equipment_no":"VARCHAR"}]'),
                                   lambda x: x.equipment_no), lambda x: x IS NOT NULL) AS nos,
        list_filter(eq, lambda x: x IS NOT NULL) AS labels,
        list_sort(list_distinct(list_transform(from_json(j->'$.cargo', '[{"package_type":"VARCHAR"}]'),
                                               lambda x: x.package_type))) AS pts
      FROM e),
n AS (SELECT *,
        CASE WHEN len(i20) > 0 THEN list_sum(list_transform(i20, lambda x: TRY_CAST(regexp_extract(x, '^\s*([0-9]+)', 1) AS INTEGER))) END AS n20,
        CASE WHEN len(i40) > 0 THEN list_sum(list_transform(i40, lambda x: TRY_CAST(regexp_extract(x, '^\s*([0-9]+)', 1) AS INTEGER))) END AS n40
      FROM c)
SELECT fo_id, n20, n40, coalesce(n20, 0) + coalesce(n40, 0) AS containers, coalesce(n20, 0) + 2 * coalesce(n40, 0) AS teu,
       CASE WHEN len(nos) > 0 THEN array_to_string(nos, ' | ') END AS container_list,
       CASE WHEN len(labels) > 0 THEN array_to_string(labels, ' + ') END AS equipment_label,
       CASE WHEN len(pts) > 0 THEN array_to_string(pts, ', ') END AS package_types
FROM n
