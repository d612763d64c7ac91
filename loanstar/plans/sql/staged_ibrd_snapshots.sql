-- IBRD staging table: one typed row per (loan_number, snapshot_date); the latest delivery wins.
WITH docs AS (
    SELECT file_path, file_modified, jsontext::JSON AS doc
    FROM ibrd_landing
    WHERE json_valid(jsontext)
),
lists AS (
    SELECT file_path, file_modified,
           doc->>'snapshot_date' AS snapshot_text,
           doc->>'uploaded_at' AS uploaded_text,
           CASE WHEN json_type(doc, '$.loans') = 'ARRAY' THEN json_extract(doc, '$.loans[*]') END AS loans
    FROM docs
),
elems AS (
    SELECT file_path, file_modified, snapshot_text, uploaded_text,
           unnest(loans) AS loan, generate_subscripts(loans, 1) AS pos
    FROM lists
),
typed AS (
    SELECT
        file_path, file_modified, pos,
        CASE WHEN regexp_full_match(snapshot_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?') THEN TRY_CAST(substr(snapshot_text, 1, 10) AS DATE) END AS snapshot_date,
        CASE WHEN regexp_full_match(uploaded_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?') THEN TRY_CAST(substr(uploaded_text, 1, 10) AS DATE) END AS uploaded_at,
        CASE WHEN regexp_full_match(loan->>'agreement_signing_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?') THEN TRY_CAST(substr(loan->>'agreement_signing_date', 1, 10) AS DATE) END AS agreement_signing_date,
        CASE WHEN regexp_full_match(loan->>'board_approval_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?') THEN TRY_CAST(substr(loan->>'board_approval_date', 1, 10) AS DATE) END AS board_approval_date,
        loan->>'borrower' AS borrower,
        CASE WHEN regexp_full_match(loan->>'closed_date_most_recent', '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?') THEN TRY_CAST(substr(loan->>'closed_date_most_recent', 1, 10) AS DATE) END AS closed_date_most_recent,
        loan->>'country' AS country,
        loan->>'country_code' AS country_code,
        loan->>'currency_of_commitment' AS currency_of_commitment,
        CASE WHEN regexp_full_match(loan->>'effective_date_most_recent', '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?') THEN TRY_CAST(substr(loan->>'effective_date_most_recent', 1, 10) AS DATE) END AS effective_date_most_recent,
        CASE WHEN regexp_full_match(loan->>'end_of_period', '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?') THEN TRY_CAST(substr(loan->>'end_of_period', 1, 10) AS DATE) END AS end_of_period,
        CASE WHEN regexp_full_match(loan->>'first_repayment_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?') THEN TRY_CAST(substr(loan->>'first_repayment_date', 1, 10) AS DATE) END AS first_repayment_date,
        loan->>'guarantor' AS guarantor,
        loan->>'guarantor_country_code' AS guarantor_country_code,
        CASE WHEN regexp_full_match(loan->>'interest_rate', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(loan->>'interest_rate' AS DECIMAL(4,2)) END AS interest_rate,
        CASE WHEN regexp_full_match(loan->>'last_disbursement_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?') THEN TRY_CAST(substr(loan->>'last_disbursement_date', 1, 10) AS DATE) END AS last_disbursement_date,
        CASE WHEN regexp_full_match(loan->>'last_repayment_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?') THEN TRY_CAST(substr(loan->>'last_repayment_date', 1, 10) AS DATE) END AS last_repayment_date,
        loan->>'project_id' AS project_id,
        loan->>'project_name' AS project_name,
        loan->>'region' AS region,
        CASE WHEN regexp_full_match(loan->>'borrowers_obligation', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(loan->>'borrowers_obligation' AS DECIMAL(12,2)) END AS borrowers_obligation_usd,
        CASE WHEN regexp_full_match(loan->>'cancelled_amount', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(loan->>'cancelled_amount' AS DECIMAL(12,2)) END AS cancelled_amount_usd,
        CASE WHEN regexp_full_match(loan->>'disbursed_amount', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(loan->>'disbursed_amount' AS DECIMAL(12,2)) END AS disbursed_amount_usd,
        CASE WHEN regexp_full_match(loan->>'undisbursed_amount', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(loan->>'undisbursed_amount' AS DECIMAL(12,2)) END AS undisbursed_amount_usd,
        CASE WHEN regexp_full_match(loan->>'due_3rd_party', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(loan->>'due_3rd_party' AS DECIMAL(12,2)) END AS due_3rd_party_usd,
        CASE WHEN regexp_full_match(loan->>'exchange_adjustment', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(loan->>'exchange_adjustment' AS DECIMAL(12,2)) END AS exchange_adjustment_usd,
        CASE WHEN regexp_full_match(loan->>'original_principal_amount', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(loan->>'original_principal_amount' AS DECIMAL(12,2)) END AS original_principal_amount_usd,
        CASE WHEN regexp_full_match(loan->>'repaid_3rd_party', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(loan->>'repaid_3rd_party' AS DECIMAL(12,2)) END AS repaid_3rd_party_usd,
        CASE WHEN regexp_full_match(loan->>'sold_3rd_party', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(loan->>'sold_3rd_party' AS DECIMAL(12,2)) END AS sold_3rd_party_usd,
        loan->>'loan_number' AS loan_number,
        loan->>'loan_status' AS loan_status,
        loan->>'loan_type' AS loan_type,
        CASE WHEN regexp_full_match(loan->>'due_to_ibrd', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(loan->>'due_to_ibrd' AS DECIMAL(12,2)) END AS due_to_ibrd_usd,
        CASE WHEN regexp_full_match(loan->>'repaid_to_ibrd', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(loan->>'repaid_to_ibrd' AS DECIMAL(12,2)) END AS repaid_to_ibrd_usd,
        CASE WHEN regexp_full_match(loan->>'loans_held', '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(loan->>'loans_held' AS DECIMAL(12,2)) END AS loans_held_usd
    FROM elems
),
keyed AS (
    SELECT md5(concat_ws('-', coalesce(loan_number, '_null_'), coalesce(snapshot_date::VARCHAR, '_null_'))) AS loan_snapshot_id, *
    FROM typed
)
SELECT
    loan_snapshot_id,
    agreement_signing_date,
    board_approval_date,
    borrower,
    closed_date_most_recent,
    country,
    country_code,
    currency_of_commitment,
    effective_date_most_recent,
    end_of_period,
    first_repayment_date,
    guarantor,
    guarantor_country_code,
    interest_rate,
    last_disbursement_date,
    last_repayment_date,
    project_id,
    project_name,
    region,
    borrowers_obligation_usd,
    cancelled_amount_usd,
    disbursed_amount_usd,
    undisbursed_amount_usd,
    due_3rd_party_usd,
    exchange_adjustment_usd,
    original_principal_amount_usd,
    repaid_3rd_party_usd,
    sold_3rd_party_usd,
    loan_number,
    loan_status,
    loan_type,
    due_to_ibrd_usd,
    repaid_to_ibrd_usd,
    loans_held_usd,
    snapshot_date,
    uploaded_at
FROM keyed
QUALIFY row_number() OVER (
    PARTITION BY loan_snapshot_id
    ORDER BY uploaded_at DESC NULLS LAST, file_modified DESC, file_path DESC, pos DESC
) = 1
