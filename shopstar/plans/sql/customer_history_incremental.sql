-- same as: scd2_customer_history
