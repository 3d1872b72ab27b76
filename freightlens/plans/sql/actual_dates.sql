-- Earliest final actual departure and arrival from the document's status updates.
WITH d AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM freight_orders),
v AS (SELECT fo_id, job_no, pre_alert_at, j->>'$.operational_status' AS op,
        TRY_CAST(j->>'$.pta' AS DATE) pta, TRY_CAST(j->>'$.eta' AS DATE) eta, TRY_CAST(j->>'$.eta_feed' AS DATE) eta_feed,
        TRY_CAST(j->>'$.ptd' AS DATE) ptd, TRY_CAST(j->>'$.etd' AS DATE) etd, TRY_CAST(j->>'$.etd_feed' AS DATE) etd_feed,
        TRY_CAST(j->>'$.loading_date' AS DATE) departure, TRY_CAST(j->>'$.arrival_date' AS DATE) arrival,
        TRY_CAST(j->>'$.delivery_date' AS DATE) delivery,
        TRY_CAST(list_filter(from_json(CASE WHEN json_type(j, '$.date_templates') = 'ARRAY' THEN j->'$.date_templates' ELSE j->'$.custom_dates' END, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'Cargo Ready Date Actual')[1].value AS DATE) AS crd_actual,
        TRY_CAST(list_filter(from_json(CASE WHEN json_type(j, '$.custom_dates') = 'ARRAY' THEN j->'$.custom_dates' ELSE j->'$.date_templates' END, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'Cargo Ready Date Actual')[1].value AS DATE) AS crd_actual_custom,
        TRY_CAST(list_filter(from_json(CASE WHEN json_type(j, '$.custom_dates') = 'ARRAY' THEN j->'$.custom_dates' ELSE j->'$.date_templates' END, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'Cargo Ready Date Estimated')[1].value AS DATE) AS crd_estimated,
        TRY_CAST(list_filter(from_json(CASE WHEN json_type(j, '$.date_templates') = 'ARRAY' THEN j->'$.date_templates' ELSE j->'$.custom_dates' END, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'Goods Cleared at Origin Customs')[1].value AS DATE) AS cleared_origin,
        TRY_CAST(list_filter(from_json(CASE WHEN json_type(j, '$.date_templates') = 'ARRAY' THEN j->'$.date_templates' ELSE j->'$.custom_dates' END, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'Goods Cleared at Destination Customs')[1].value AS DATE) AS cleared_destination,
        TRY_CAST(list_filter(from_json(CASE WHEN json_type(j, '$.date_templates') = 'ARRAY' THEN j->'$.date_templates' ELSE j->'$.custom_dates' END, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'POD Date')[1].value AS DATE) AS pod_date, TRY_CAST(list_filter(from_json(CASE WHEN json_type(j, '$.date_templates') = 'ARRAY' THEN j->'$.date_templates' ELSE j->'$.custom_dates' END, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'D/O Date')[1].value AS DATE) AS do_date, TRY_CAST(list_filter(from_json(CASE WHEN json_type(j, '$.date_templates') = 'ARRAY' THEN j->'$.date_templates' ELSE j->'$.custom_dates' END, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'D/O Expiry Date')[1].value AS DATE) AS do_expiry,
        list_min(list_transform(list_filter(from_json(j->'$.status_updates', '[{"status":"VARCHAR","date":"VARCHAR","comments":"VARCHAR"}]'), lambda u: (contains(lower(u.status), 'actual time of departure') OR contains(lower(u.status), 'vessel departure')) AND contains(lower(u.comments), 'transshipment port: no')), lambda u: TRY_CAST(u.date AS DATE))) AS actual_departure,
        list_min(list_transform(list_filter(from_json(j->'$.status_updates', '[{"status":"VARCHAR","date":"VARCHAR","comments":"VARCHAR"}]'), lambda u: (contains(lower(u.status), 'actual time of arrival') OR contains(lower(u.status), 'vessel arrival')) AND contains(lower(u.comments), 'transshipment port: no')), lambda u: TRY_CAST(u.date AS DATE))) AS actual_arrival
      FROM d),
f AS (SELECT *, coalesce(pta, eta) AS committed_eta, coalesce(eta_feed, eta, pta) AS best_eta,
        coalesce(ptd, etd) AS committed_etd, coalesce(etd_feed, etd, ptd) AS best_etd,
        coalesce(crd_actual_custom, crd_estimated) AS crd FROM v)
SELECT fo_id, actual_departure, actual_arrival FROM f
