SELECT * FROM batch_completeness
