SELECT unnest(['csv', 'tsv', 'json', 'orc', 'parquet']) AS file_format, county, count(*) AS n_rows,
       (18 * count(*) - list_sum(list_value(unpack(count(COLUMNS(*))))))::BIGINT AS n_null_cells,
       sum(tiv_2012) AS total_tiv_2012
FROM policies
GROUP BY county
