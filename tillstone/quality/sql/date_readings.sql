SELECT column_name, text, count(*) AS row_count, parsed FROM date_texts GROUP BY ALL
