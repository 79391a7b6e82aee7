list_transform([last_name], {{collation_key}})[1]
