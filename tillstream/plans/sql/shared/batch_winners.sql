-- The first storable row of each id in the validated batches.
SELECT *
FROM {{screened_batches}}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_id, row_no) = 1
