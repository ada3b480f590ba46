WITH standardised AS (
    SELECT file_id,
           [trim(regexp_replace(lower(field), '[^a-z0-9]+', '_', 'g'), '_') FOR field IN fields]
               AS headings
    FROM {export_fields}
    WHERE is_header
), chosen AS (
    SELECT *, [name FOR name IN ['promotion_flag', 'promotion', 'holiday_promotion',
                                 'holiday_or_promotion', 'holiday', 'promo']
               IF list_contains(headings, name)][1] AS promotion
    FROM standardised
)
SELECT file_id,
       [CASE name WHEN 'date' THEN 'event_date' WHEN 'inventory_level' THEN 'inventory_on_hand'
                  WHEN promotion THEN 'promotion_flag' ELSE name END FOR name IN headings] AS names
FROM chosen
