-- The tracking feed's distinct missing fields and reasons per job and office.
WITH r AS (SELECT DISTINCT job_no, office, feed_missing_data AS t FROM tracker WHERE feed_missing_data IS NOT NULL),
l AS (SELECT job_no, office,
        CASE WHEN json_valid(t) AND json_type(t::JSON) = 'ARRAY' THEN from_json(t::JSON, '[{"field":"VARCHAR","reason":"VARCHAR"}]')
             WHEN json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN [from_json(t::JSON, '{"field":"VARCHAR","reason":"VARCHAR"}')]
        END AS items FROM r),
i AS (SELECT DISTINCT job_no, office, x.field AS field, x.reason AS reason
      FROM (SELECT job_no, office, unnest(items) AS x FROM l) WHERE x.field IS NOT NULL)
SELECT job_no, office, string_agg(DISTINCT field, '; ' ORDER BY field) AS fields,
       string_agg(DISTINCT field || ': ' || coalesce(reason, ''), '; ' ORDER BY field || ': ' || coalesce(reason, '')) AS reasons,
       count(*) AS errors
FROM i GROUP BY job_no, office
