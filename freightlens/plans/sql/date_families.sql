-- Committed, best and source-labelled ETA/ETD and actual milestones from the shipment document.
WITH d AS (SELECT fo_id, CASE WHEN json_valid(payload) THEN payload END AS j FROM freight_orders),
v AS (SELECT fo_id,
        TRY_CAST(j->>'$.pta' AS DATE) pta, TRY_CAST(j->>'$.eta' AS DATE) eta, TRY_CAST(j->>'$.eta_feed' AS DATE) eta_feed,
        TRY_CAST(j->>'$.ptd' AS DATE) ptd, TRY_CAST(j->>'$.etd' AS DATE) etd, TRY_CAST(j->>'$.etd_feed' AS DATE) etd_feed,
        j->>'$.eta_preference' eta_pref, j->>'$.etd_preference' etd_pref,
        TRY_CAST(j->>'$.loading_date' AS DATE) dep, TRY_CAST(j->>'$.arrival_date' AS DATE) arr,
        TRY_CAST(j->>'$.delivery_date' AS DATE) dlv FROM d)
SELECT fo_id, COALESCE(pta, eta) AS committed_eta, COALESCE(eta_feed, eta, pta) AS best_eta,
       CASE WHEN eta_pref = 'eta_tracking' AND eta IS NOT NULL THEN 'Tracking'
            WHEN eta_pref = 'eta_standard' AND eta IS NOT NULL THEN 'Manual' END AS eta_source,
       COALESCE(ptd, etd) AS committed_etd, COALESCE(etd_feed, etd, ptd) AS best_etd,
       CASE WHEN etd_pref = 'etd_tracking' AND etd IS NOT NULL THEN 'Tracking'
            WHEN etd_pref = 'etd_standard' AND etd IS NOT NULL THEN 'Manual' END AS etd_source,
       dep AS departure, arr AS arrival, dlv AS delivery
FROM v
