SELECT model, column_name, record_id FROM mart_cells WHERE cell IS NULL
