-- The raw sales with all arrivals applied.
WITH batch AS $latest_arrivals SELECT * FROM $upserted
