WITH service AS ${customer_punctuality}
FROM ${profiled_customers}
