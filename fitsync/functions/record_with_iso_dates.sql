struct_update(
    struct_pack({{record_fields}}),
    last_visit_date := strftime(last_visit_date, '%Y-%m-%dT%H:%M:%S.%gZ'),
    expiration_date := expiration_date || 'T00:00:00.000Z',
    transmission_to_worker := transmission_to_worker || 'T00:00:00.000Z',
    transmission_to_employer := transmission_to_employer || 'T00:00:00.000Z'
)
