SELECT expectation, column_name, element_count, unexpected_count, unexpected_count = 0 AS success
FROM check_results WHERE layer = 'bronze'
