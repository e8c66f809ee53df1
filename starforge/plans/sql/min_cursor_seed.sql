SELECT min(Transaction_ID) AS min_transaction_id, count(*) AS rows FROM bronze_sales
