-- Yellow and red booking, transit and customs exceptions under each company's own active rules (as of 2025-12-31).
WITH d AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM freight_orders WHERE deleted_at IS NULL),
n AS (SELECT fo_id, coalesce(j->>'$.service', service) AS service,
        CASE WHEN job_no IS NULL THEN destination_port ELSE coalesce(j->>'$.destination_port', destination_port) END AS port,
        from_json(CASE WHEN json_type(j, '$.custom_dates') = 'ARRAY' THEN j->'$.custom_dates' ELSE j->'$.date_templates' END, '[{"name":"VARCHAR","value":"VARCHAR"}]') AS custom_first,
        from_json(CASE WHEN json_type(j, '$.date_templates') = 'ARRAY' THEN j->'$.date_templates' ELSE j->'$.custom_dates' END, '[{"name":"VARCHAR","value":"VARCHAR"}]') AS templates_first,
        try_cast(j->>'$.loading_date' AS DATE) AS departure, try_cast(j->>'$.arrival_date' AS DATE) AS arrival, try_cast(j->>'$.delivery_date' AS DATE) AS delivery,
        coalesce(try_cast(j->>'$.pta' AS DATE), try_cast(j->>'$.eta' AS DATE)) AS committed_eta, try_cast(j->>'$.eta_feed' AS DATE) AS eta_feed,
        coalesce(try_cast(j->>'$.etd_feed' AS DATE), try_cast(j->>'$.ptd' AS DATE), try_cast(j->>'$.etd' AS DATE)) AS leaving FROM d),
f AS (SELECT *, CASE WHEN contains(service, '_') THEN upper(split_part(service, '_', 1)) END AS mode,
        date_diff('day', coalesce(try_cast(list_filter(custom_first, lambda x: x.name = 'Cargo Ready Date Actual')[1].value AS DATE),
                                  try_cast(list_filter(custom_first, lambda x: x.name = 'Cargo Ready Date Estimated')[1].value AS DATE)), leaving) AS gap,
        date_diff('day', committed_eta, eta_feed) AS slip, date_diff('day', arrival, DATE '2025-12-31') AS waiting,
        try_cast(list_filter(templates_first, lambda x: x.name = 'Goods Cleared at Destination Customs')[1].value AS DATE) AS cleared FROM n),
p AS (SELECT DISTINCT l.line_id, f.*, l.company_id, l.po_no FROM po_links k JOIN po_lines l USING (line_id) JOIN f USING (fo_id)),
e AS (
  SELECT p.*, x.exception, x.rule, x.days, x.state FROM p, LATERAL (VALUES
    ('booking', 'Booking Performance', gap, CASE WHEN departure <= DATE '2025-12-31' THEN 'done' ELSE 'open' END),
    ('transit', 'Transit Delay', slip, CASE WHEN arrival <= DATE '2025-12-31' THEN 'done'
       WHEN departure <= DATE '2025-12-31' AND committed_eta IS NOT NULL AND eta_feed IS NOT NULL THEN 'open' END),
    ('customs', 'Customs Clearance & Delivery', waiting, CASE WHEN cleared <= DATE '2025-12-31' OR delivery <= DATE '2025-12-31' THEN 'done'
       WHEN arrival <= DATE '2025-12-31' THEN 'open' END)) x(exception, rule, days, state)),
m AS (
  SELECT e.line_id, e.fo_id, e.exception, e.company_id, e.po_no, e.days,
    arg_min(struct_pack(hi := r.max_days), rule_id) FILTER (severity = 'Green') AS green,
    arg_min(struct_pack(lo := r.min_days, hi := r.max_days), rule_id) FILTER (severity = 'Yellow') AS yellow,
    arg_min(struct_pack(lo := r.min_days), rule_id) FILTER (severity = 'Red') AS red
  FROM e JOIN sla_rules r ON r.active = 'Yes' AND r.company_id = e.company_id AND r.exception = e.rule
    AND (e.exception = 'booking' OR upper(r.mode) = e.mode) AND (e.exception <> 'customs' OR r.destination_port = e.port)
  WHERE state = 'open' GROUP BY ALL),
c AS (SELECT *, CASE exception
    WHEN 'booking' THEN CASE WHEN days <= green.hi THEN 'green' WHEN days > yellow.lo AND days <= yellow.hi THEN 'yellow' WHEN days > red.lo THEN 'red' END
    WHEN 'transit' THEN CASE WHEN days <= yellow.lo THEN 'green' WHEN days > red.lo THEN 'red' WHEN days > yellow.lo AND days <= yellow.hi THEN 'yellow' END
    ELSE CASE WHEN days <= green.hi THEN 'green' WHEN days > red.lo THEN 'red' WHEN days > yellow.lo AND days <= yellow.hi THEN 'yellow' END END AS colour FROM m)
SELECT line_id, fo_id, exception, company_id, po_no, colour, days FROM c WHERE colour IN ('yellow', 'red')
