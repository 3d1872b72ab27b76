-- Placement, booking and customs scores against 5, 7 and 3 day targets per pair.
WITH d AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM freight_orders),
v AS (SELECT fo_id, job_no, pre_alert_at, j->>'$.operational_status' AS op,
        TRY_CAST(j->>'$.pta' AS DATE) pta, TRY_CAST(j->>'$.eta' AS DATE) eta, TRY_CAST(j->>'$.eta_feed' AS DATE) eta_feed,
        TRY_CAST(j->>'$.ptd' AS DATE) ptd, TRY_CAST(j->>'$.etd' AS DATE) etd, TRY_CAST(j->>'$.etd_feed' AS DATE) etd_feed,
        TRY_CAST(j->>'$.loading_date' AS DATE) departure, TRY_CAST(j->>'$.arrival_date' AS DATE) arrival,
        TRY_CAST(j->>'$.delivery_date' AS DATE) delivery,
        TRY_CAST(list_filter(from_json(CASE WHEN json_type(j, '$.date_templates') = 'ARRAY' THEN j->'$.date_templates' ELSE j->'$.custom_dates' END, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'Cargo Ready Date Actual')[1].value AS DATE) AS crd_actual,
        TRY_CAST(list_filter(from_json(CASE WHEN json_type(j, '$.custom_dates') = 'ARRAY' THEN j->'$.custom_dates' ELSE j->'$.date_templates' END, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'Cargo Ready Date Actual')[1].value AS DATE) AS crd_actual_custom,
        TRY_CAST(list_filter(from_json(CASE WHEN json_type(j, '$.custom_dates') = 'ARRAY' THEN j->'$.custom_dates' ELSE j->'$.date_templates' END, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'Cargo Ready Date Estimated')[1].value AS DATE) AS crd_estimated,
        TRY_CAST(list_filter(from_json(CASE WHEN json_type(j, '$.date_templates') = 'ARRAY' THEN j->'$.date_templates' ELSE j->'$.custom_dates' END, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'Cargo Ready Date Estimated')[1].value AS DATE) AS crd_estimated_t,
        TRY_CAST(list_filter(from_json(CASE WHEN json_type(j, '$.date_templates') = 'ARRAY' THEN j->'$.date_templates' ELSE j->'$.custom_dates' END, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'Goods Cleared at Origin Customs')[1].value AS DATE) AS cleared_origin,
        TRY_CAST(list_filter(from_json(CASE WHEN json_type(j, '$.date_templates') = 'ARRAY' THEN j->'$.date_templates' ELSE j->'$.custom_dates' END, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'Goods Cleared at Destination Customs')[1].value AS DATE) AS cleared_destination,
        TRY_CAST(list_filter(from_json(CASE WHEN json_type(j, '$.date_templates') = 'ARRAY' THEN j->'$.date_templates' ELSE j->'$.custom_dates' END, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'POD Date')[1].value AS DATE) AS pod_date, TRY_CAST(list_filter(from_json(CASE WHEN json_type(j, '$.date_templates') = 'ARRAY' THEN j->'$.date_templates' ELSE j->'$.custom_dates' END, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'D/O Date')[1].value AS DATE) AS do_date, TRY_CAST(list_filter(from_json(CASE WHEN json_type(j, '$.date_templates') = 'ARRAY' THEN j->'$.date_templates' ELSE j->'$.custom_dates' END, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda x: x.name = 'D/O Expiry Date')[1].value AS DATE) AS do_expiry,
        list_min(list_transform(list_filter(from_json(j->'$.status_updates', '[{"status":"VARCHAR","date":"VARCHAR","comments":"VARCHAR"}]'), lambda u: (contains(lower(u.status), 'actual time of departure') OR contains(lower(u.status), 'vessel departure')) AND contains(lower(u.comments), 'transshipment port: no')), lambda u: TRY_CAST(u.date AS DATE))) AS actual_departure,
        list_min(list_transform(list_filter(from_json(j->'$.status_updates', '[{"status":"VARCHAR","date":"VARCHAR","comments":"VARCHAR"}]'), lambda u: (contains(lower(u.status), 'actual time of arrival') OR contains(lower(u.status), 'vessel arrival')) AND contains(lower(u.comments), 'transshipment port: no')), lambda u: TRY_CAST(u.date AS DATE))) AS actual_arrival
      FROM d),
f AS (SELECT *, coalesce(pta, eta) AS committed_eta, coalesce(eta_feed, eta, pta) AS best_eta,
        coalesce(ptd, etd) AS committed_etd, coalesce(etd_feed, etd, ptd) AS best_etd,
        coalesce(crd_actual_custom, crd_estimated) AS crd, coalesce(crd_actual, crd_estimated_t) AS crd_t FROM v)
, pl AS (SELECT p.line_id, p.fo_id, l.requisition_approved, l.po_approved, l.need_by, f.*
        EXCLUDE (fo_id), coalesce(f.departure, f.best_etd) AS dep, coalesce(f.arrival, f.best_eta) AS arr
      FROM (SELECT DISTINCT line_id, fo_id FROM po_links WHERE line_id IS NOT NULL AND fo_id IS NOT NULL) p
      JOIN po_lines l ON l.line_id = p.line_id JOIN f ON f.fo_id = p.fo_id),
lt AS (SELECT *, coalesce(datediff('day', requisition_approved, po_approved), 0) AS placement,
        CASE WHEN delivery IS NOT NULL THEN coalesce(datediff('day', po_approved, crd_t), 0) ELSE 0 END AS production,
        coalesce(datediff('day', crd_t, dep), 0) AS booking, datediff('day', dep, arr) AS transit,
        coalesce(datediff('day', arrival, delivery), 0) AS customs,
        datediff('day', requisition_approved, delivery) AS end_to_end,
        CASE WHEN coalesce(eta_feed, eta) + 3 <= DATE '2025-12-31' AND delivery IS NULL THEN DATE '2025-12-31' + 1
             ELSE coalesce(eta_feed, eta) + 3 END AS current_edd
      FROM pl)
SELECT line_id, fo_id,
  CASE WHEN requisition_approved IS NULL OR po_approved IS NULL THEN 0.0 ELSE CASE WHEN placement <= 5 THEN 1.0 ELSE 1.0 - abs(CAST(placement AS DOUBLE) / 5.0) END END AS placement_score,
  CASE WHEN booking > 0 THEN CASE WHEN booking <= 7 THEN 1.0 ELSE 1.0 - abs(CAST(booking AS DOUBLE) / 7.0) END ELSE 0.0 END AS booking_score,
  CASE WHEN delivery IS NOT NULL AND arrival IS NOT NULL THEN CASE WHEN customs <= 3 THEN 1.0 ELSE 1.0 - abs(CAST(customs AS DOUBLE) / 3.0) END ELSE 0.0 END AS customs_score
FROM lt
