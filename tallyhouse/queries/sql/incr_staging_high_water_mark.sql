WITH batch AS $arrivals_past_mark, sales AS $upserted SELECT * FROM $staged
