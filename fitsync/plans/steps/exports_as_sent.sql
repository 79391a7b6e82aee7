SELECT *, unnest({{payload_struct}}) FROM stored_rows WHERE kind = 'export'
