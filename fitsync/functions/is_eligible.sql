-- Over a visit called e.
coalesce(e.deleted_at IS NULL AND e.no_show = 0 AND e.result <> '' AND e.release_date IS NOT NULL,
         false)
