SELECT file_name, cells[1] AS saleid, cells[2] AS productid, cells[3] AS productname, cells[4] AS brand,
       cells[5] AS category, cells[6] AS retailerid, cells[7] AS retailername, cells[8] AS channel,
       cells[9] AS location, cells[10] AS quantity, cells[11] AS price, cells[12] AS date
FROM (SELECT file_name, [if(f LIKE '"%', replace(f[2:-2], '""', '"'), nullif(f, '')) FOR f IN fields] AS cells
      FROM $split_lines WHERE accepted AND place > 1 AND well_formed AND len(fields) = 12)
