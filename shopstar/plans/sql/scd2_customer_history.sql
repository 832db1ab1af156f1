-- uses: customer_history
SELECT * FROM history
