SELECT * FROM examinations
