SELECT * EXCLUDE (job) FROM $birthday_update
