-- Tracker rows of the clients in the token |42|1007|.
SELECT shipment_id, client_id, container_no FROM tracker WHERE client_id IN (42, 1007)
