WITH queued AS (
    SELECT store_id, product_id, available_stock > level AS gives,
           floor(abs(available_stock - level))::BIGINT AS amount,
           sum(amount) OVER (PARTITION BY product_id, gives ORDER BY amount DESC, store_id) AS upto
    FROM {latest_closing_stock} JOIN {master_products} USING (product_id)
    WHERE level > 0
)
SELECT product_id, giver.store_id AS from_store_id, taker.store_id AS to_store_id,
       (least(giver.upto, taker.upto)
        - greatest(giver.upto - giver.amount, taker.upto - taker.amount))::BIGINT AS units
FROM queued AS giver JOIN queued AS taker USING (product_id)
WHERE giver.gives AND NOT taker.gives AND units > 0
