SELECT *
FROM bank_loans
WHERE trim(loan_id, ' ') <> ''
QUALIFY row_id = max(row_id) OVER (PARTITION BY loan_id)
