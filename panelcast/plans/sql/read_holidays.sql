SELECT DISTINCT holiday_date AS date, 1 AS is_holiday FROM bank_holidays WHERE holiday_date IS NOT NULL
