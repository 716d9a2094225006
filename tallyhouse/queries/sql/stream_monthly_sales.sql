WITH sales AS $latest_arrivals SELECT * FROM $totals_by_stored_names
