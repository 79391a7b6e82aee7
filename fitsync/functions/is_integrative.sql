(test_id NOT BETWEEN 101 AND 109 AND test_id <> 113)
