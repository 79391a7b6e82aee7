list_transform([description], {{collation_key}})[1]
