-- Door travel days from loading to arrival, inclusive.
SELECT shipment_id, container_no, CAST(arrival - loading + 1 AS INTEGER) AS travel_days FROM tracker
