"""Reading stored tables, files, document exports and databases; appending loads,
writing date-partitioned tables and exporting failed-check rows."""
