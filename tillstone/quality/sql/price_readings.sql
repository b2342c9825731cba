SELECT column_name, text, count(*) AS row_count, parsed FROM price_texts GROUP BY ALL
