SELECT file_name, count(DISTINCT trim(meter_id, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS n_meters,
       count(*) AS n_rows
FROM meter_readings GROUP BY file_name
