SELECT * FROM fleet_rows WHERE regexp_full_match(db, 'z[0-9][0-9]')
