WITH sales AS $latest_arrivals SELECT f.*, arrival_id FROM $facts f JOIN sales ON saleid = sale_id
