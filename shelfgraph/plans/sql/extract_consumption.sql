SELECT product_name AS product_id,
       customer_id || '_' || product_name || '_' || strftime(purchase_date, '%Y-%m-%d') AS transaction_id,
       percentage_consumed
FROM purchases
