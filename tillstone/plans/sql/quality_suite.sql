SELECT * FROM check_results
