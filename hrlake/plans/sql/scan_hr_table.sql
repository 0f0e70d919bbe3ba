SELECT * FROM timesheets
