SELECT DISTINCT batch_id, row_no, reason,
    CASE WHEN reason IS NULL THEN event_id END AS stored_event_id,
    CASE WHEN reason IS NULL THEN price END AS stored_price
FROM {{screened_batches}}
