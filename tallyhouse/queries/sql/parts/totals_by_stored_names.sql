-- The monthly rollup of `sales` under the names in the stored dimensions.
WITH products AS (FROM stored_products), retailers AS (FROM stored_retailers) SELECT * FROM $monthly_totals
