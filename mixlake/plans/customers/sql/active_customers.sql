SELECT cust_code, no_cli, brand_name, client_desc, active_flg, available_credit, credit_line,
       round((100 * available_credit / nullif(credit_line, 0))::DECIMAL(38, 9), 2)::DOUBLE AS credit_utilization_pct,
       created_ts, (${report_date} - created_ts::DATE)::INT AS days_since_creation, country_name, region_name,
       province_name, district_name, zone_name, client_address, zip_code, client_phone, email_id, file_date
FROM raw_clientes
WHERE active_flg AND cust_code IS NOT NULL
