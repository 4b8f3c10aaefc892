CASE WHEN abs(price) < 0.001 THEN 0::DECIMAL(10, 2)
     WHEN abs(price) < 99999999.995 THEN price::VARCHAR::DECIMAL(10, 2) END
