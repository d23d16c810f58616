SELECT unique_id, count(*) AS n_arrivals,
  count(*) FILTER (WHERE (epoch_us(arrived_at) - epoch_us(ds)) / 3600000000.0 - 1 > 6) AS n_late,
  max((epoch_us(arrived_at) - epoch_us(ds)) / 3600000000.0 - 1) AS max_delay_hours
FROM panel_arrivals GROUP BY unique_id
