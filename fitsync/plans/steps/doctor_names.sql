SELECT id AS user_id, name || ' ' || surname AS medico_competente FROM users
