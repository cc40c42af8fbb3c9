-- Valid sales rows of the CSV lines.
WITH c0 AS (SELECT file_name, line_no, line,
                   regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS clean
            FROM sales_csv_lines),
     c1 AS (SELECT *, regexp_extract_all(clean, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS raw FROM c0),
     c2 AS (SELECT *, list_transform(raw, lambda x: NULLIF(trim(CASE WHEN regexp_full_match(trim(x, ' '), '(?s)".*"')
                                          THEN replace(substr(trim(x, ' '), 2, length(trim(x, ' ')) - 2), '""', '"')
                                          ELSE trim(x, ' ') END, ' '), '')) AS v
            FROM c1),
     c3 AS (SELECT file_name, line_no, line, clean, len(raw) AS n,
                   v[1] AS region, v[2] AS country_code, v[3] AS item_type, v[4] AS sales_channel, v[5] AS order_priority,
                   CASE WHEN regexp_full_match(v[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v[6], '%Y-%m-%d') AS DATE)
                        WHEN regexp_full_match(v[6], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(v[6], '%-m/%-d/%Y') AS DATE) END AS order_date,
                   CASE WHEN regexp_full_match(v[7], '[+-]?[0-9]+') THEN TRY_CAST(v[7] AS BIGINT) END AS order_id,
                   CASE WHEN regexp_full_match(v[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v[8], '%Y-%m-%d') AS DATE)
                        WHEN regexp_full_match(v[8], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(v[8], '%-m/%-d/%Y') AS DATE) END AS ship_date,
                   CASE WHEN regexp_full_match(v[9], '[+-]?[0-9]+') THEN TRY_CAST(v[9] AS INTEGER) END AS units_sold,
                   CASE WHEN regexp_full_match(v[10], '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(v[10] AS DECIMAL(12,2)) END AS unit_price,
                   CASE WHEN regexp_full_match(v[11], '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(v[11] AS DECIMAL(12,2)) END AS unit_cost
            FROM c2),
     classified AS (SELECT *,
         CASE WHEN regexp_full_match(clean, '\s*') THEN 'blank'
              WHEN clean = 'region,country_code,item_type,sales_channel,order_priority,order_date,order_id,ship_date,units_sold,unit_price,unit_cost' THEN 'header'
              WHEN n <> 11 THEN 'cell_count'
              WHEN order_date IS NULL OR ship_date IS NULL THEN 'bad_date'
              WHEN order_id IS NULL OR units_sold IS NULL OR unit_price IS NULL OR unit_cost IS NULL THEN 'bad_number'
              ELSE 'row' END AS kind
       FROM c3),
     loaded AS (SELECT file_name, line_no, region, country_code, item_type, sales_channel, order_priority, order_date,
                       order_id, ship_date, units_sold, unit_price, unit_cost FROM classified WHERE kind = 'row'),
     latest AS (SELECT order_id, file_name, line_no, region, country_code, item_type, sales_channel, order_priority,
                       order_date, ship_date, units_sold, unit_price, unit_cost
                FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) AS rn FROM loaded)
                WHERE rn = 1)
SELECT * FROM loaded
