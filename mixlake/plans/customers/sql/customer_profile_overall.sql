WITH service AS ${customer_service_overall}
FROM ${profiled_customers}
