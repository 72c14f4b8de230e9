SELECT * EXCLUDE (unnamed_18) FROM readings
