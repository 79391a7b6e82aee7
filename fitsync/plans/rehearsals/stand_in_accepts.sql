coalesce(fiscal_code <> '' AND fiscal_code NOT LIKE '%3' AND fiscal_code NOT LIKE '%7', false)
