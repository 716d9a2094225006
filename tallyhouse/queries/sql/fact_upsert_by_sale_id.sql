WITH sales AS $corrected_sales SELECT * FROM $facts
