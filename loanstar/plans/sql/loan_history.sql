-- The conformed loan history of true loans with validity intervals.
-- Expects the staging tables as stg_ibrd and stg_ida (see the staging SQL).
conformed AS (
    SELECT loan_snapshot_id, agreement_signing_date, board_approval_date, borrower,
           closed_date_most_recent, country, country_code, currency_of_commitment,
           effective_date_most_recent, end_of_period, first_repayment_date, guarantor,
           guarantor_country_code, interest_rate, last_disbursement_date, last_repayment_date,
           project_id, project_name, region, borrowers_obligation_usd, cancelled_amount_usd,
           disbursed_amount_usd, undisbursed_amount_usd, due_3rd_party_usd,
           exchange_adjustment_usd, original_principal_amount_usd, repaid_3rd_party_usd,
           loan_number, loan_status, loan_type,
           due_to_ibrd_usd AS due_to_bank_usd, repaid_to_ibrd_usd AS repaid_to_bank_usd,
           loans_held_usd, 'IBRD' AS source_system, snapshot_date
    FROM stg_ibrd
    WHERE loan_type IS NOT NULL AND loan_type NOT IN ('GURB', 'GURF')
    UNION ALL
    SELECT loan_snapshot_id, agreement_signing_date, board_approval_date, borrower,
           closed_date_most_recent, country, country_code, currency_of_commitment,
           effective_date_most_recent, end_of_period, first_repayment_date, guarantor,
           guarantor_country_code, interest_rate, last_disbursement_date, last_repayment_date,
           project_id, project_name, region, borrowers_obligation_usd, cancelled_amount_usd,
           disbursed_amount_usd, undisbursed_amount_usd, due_3rd_party_usd,
           exchange_adjustment_usd, original_principal_amount_usd, repaid_3rd_party_usd,
           credit_number AS loan_number, credit_status AS loan_status, credit_type AS loan_type,
           due_to_ida_usd AS due_to_bank_usd, repaid_to_ida_usd AS repaid_to_bank_usd,
           credits_held_usd AS loans_held_usd, 'IDA' AS source_system, snapshot_date
    FROM stg_ida
    WHERE credit_type IS NOT NULL AND credit_type NOT IN ('IDAB', 'IDAG', 'IDAD', 'IDAH', 'IDAE')
),
with_next AS (
    SELECT *, lead(end_of_period) OVER (
        PARTITION BY loan_number
        ORDER BY end_of_period ASC NULLS LAST, snapshot_date ASC NULLS LAST, loan_snapshot_id ASC
    ) AS next_period
    FROM conformed
),
history AS (
    SELECT loan_snapshot_id, agreement_signing_date, board_approval_date, borrower,
           closed_date_most_recent, country, country_code, currency_of_commitment,
           effective_date_most_recent, end_of_period, first_repayment_date, guarantor,
           guarantor_country_code, interest_rate, last_disbursement_date, last_repayment_date,
           project_id, project_name, region, borrowers_obligation_usd, cancelled_amount_usd,
           disbursed_amount_usd, undisbursed_amount_usd, due_3rd_party_usd,
           exchange_adjustment_usd, original_principal_amount_usd, repaid_3rd_party_usd,
           loan_number, loan_status, loan_type, due_to_bank_usd, repaid_to_bank_usd,
           loans_held_usd, source_system,
           end_of_period AS valid_from,
           CASE WHEN next_period IS NOT NULL THEN next_period - 1 ELSE DATE '9999-12-31' END AS valid_to,
           next_period IS NULL AS is_current,
           snapshot_date
    FROM with_next
)
