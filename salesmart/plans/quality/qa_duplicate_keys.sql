-- uses: judged_fact
SELECT order_id, order_item_id, count(*) AS dupes FROM judged_fact WHERE duplicate_key GROUP BY ALL
