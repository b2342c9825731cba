SELECT entity, coalesce(sum(row_count), 0)::BIGINT AS row_count
FROM unnest(['customers', 'products', 'orders']) feeds (entity)
LEFT JOIN cleaned_sizes USING (entity)
GROUP BY entity
