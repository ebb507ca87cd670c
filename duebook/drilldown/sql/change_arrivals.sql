SELECT DISTINCT change_id, received_at::DATE AS received_on,
       (received_on - changed_at::DATE)::DOUBLE AS days_in_transit,
       received_on <> changed_at::DATE AS crossed_days
FROM invoice_changes
