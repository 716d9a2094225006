WITH sales AS $newest_month SELECT * FROM $totals_by_stored_names
