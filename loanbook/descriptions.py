"""Catalog descriptions for warehouse tables and columns. A column name has the same meaning in every table."""

TABLE_DESCRIPTIONS = {
    "raw_origination": "Published terms of each loan as delivered, with codes such as 999 for 'not available'.",
    "raw_performance": "Published monthly reports on each loan, as delivered.",
    "audit_origination": "Loan terms of the latest load, which are checked here before they are published.",
    "audit_performance": "Monthly reports of the latest load, which are checked here before they are published.",
    "quarantine_origination": "Published loan terms that were kept out of the models, and why.",
    "quarantine_performance": "Published monthly reports that were kept out of the models, and why.",
    "stage_origination": "Loan terms with unavailable values as null, flags filled and valuation methods named.",
    "stage_performance": "Monthly reports with the month as a date, unavailable values as null and flags filled.",
    "actual_defaults": "Whether a loan is in default in a month, and whether it is within the following year.",
    "default_predictions": "The scorecard's one-year probability of default for each performing loan and month.",
    "monthly_interest": "Interest paid per month, with arrears counted when they are settled.",
    "monthly_principal": "Unpaid principal of the portfolio per month.",
    "monthly_loan_count": "Distinct loans in the portfolio per month.",
    "monthly_loss": "Realized result of sales after default, for the months that have any.",
    "portfolio_risk": "Actual and predicted default rates of the scored loans per month.",
    "vintage_metrics": "Unpaid principal, loans and loss per vintage year and month.",
}

COLUMN_DESCRIPTIONS = {
    # Columns common to all loaded rows.
    "loan_num": "The loan's id.",
    "year": "Vintage year: when the loan was made, not when it was reported on.",
    "quarter": "Vintage quarter, 1 to 4.",
    "date": "Day on which the row was loaded.",
    "partition_text": "Month text that cannot name a folder, as delivered.",
    # Origination columns.
    "credit_score": "Borrower's credit score, 300 to 850.",
    "first_payment_month": "Month of the first instalment, as YYYYMM.",
    "first_time_home_buyer_flag": "Y for a first home, else N.",
    "maturity_date": "Month of the last scheduled instalment, as YYYYMM.",
    "metropolitan_area": "Code of the property's urban area; null in the country.",
    "mi_percentage": "Percent of the loan that is insured.",
    "num_units": "Dwellings in the property.",
    "occupancy_status": "P own home, I investment, S second home.",
    "cltv": "All loans on the property as a percent of its value.",
    "dti": "Borrower's debt payments as a percent of income.",
    "upb": "Amount lent.",
    "ltv": "Amount lent as a percent of the property's value.",
    "int_rate": "Interest rate at the start, in percent a year.",
    "channel": "How the loan was arranged: R retail, B broker, C correspondent, T other third party.",
    "prepay_penalty": "Y if early repayment carries a penalty, else N.",
    "amortization_type": "FRM fixed rate, ARM adjustable rate.",
    "property_state": "Two-letter code of the property's state.",
    "property_type": "SF house, PU planned development, CO condominium, MH manufactured home, CP cooperative.",
    "zip_code": "First three digits of the postal code, followed by 00.",
    "loan_purpose": "P purchase; C, N and R are kinds of refinance.",
    "loan_term": "Scheduled monthly instalments.",
    "num_borrowers": "Number of borrowers.",
    "seller_name": "Lender that sold the loan.",
    "servicer_name": "Company that collects the payments.",
    "sup_conf_flag": "Y for a loan above the usual size limit.",
    "pre_ref_loan_num": "Id of the loan that this one refinanced.",
    "program_indicator": "Code of the affordable-housing program, if any.",
    "ref_indicator": "Y for a relief refinance.",
    "prop_val_method": "How the property was valued: a code, or its name once staged.",
    "int_only_indicator": "Y if only interest is due at first, else N.",
    "mi_canc_indicator": "Y if the insurance was cancelled, else N.",
    # Monthly performance columns.
    "month_reporting": "Month reported on: YYYYMM as delivered, its last day once staged.",
    "current_actual_upb": "Unpaid balance; 0 once the loan is closed.",
    "current_delinquency_status": "Months behind; RA property taken over, XX unknown.",
    "loan_age": "Months since the loan began.",
    "remaining_months_to_legal_maturity": "Months until the last scheduled instalment.",
    "defect_settlement_date": "Month in which a defect of the loan was settled, as YYYYMM.",
    "modification_flag": "Y modified this month, P modified earlier.",
    "zero_balance_code": "Why the loan closed: 01 repaid; 02, 03, 09, 15 sold after default; 16, 96 removed.",
    "zero_balance_effective_date": "Month in which the loan closed, as YYYYMM.",
    "current_int_rate": "Interest rate this month, in percent a year.",
    "current_non_int_upb": "Deferred balance, which bears no interest.",
    "ddlpi": "Month in which the last paid instalment was due, as YYYYMM.",
    "mi_recoveries": "Money recovered from insurance after a default.",
    "net_sale_proceeds": "Money recovered by the sale after a default.",
    "non_mi_recoveries": "Other money recovered after a default.",
    "total_expenses": "All costs of the sale after a default, as a negative amount.",
    "legal_costs": "Legal costs of that sale.",
    "maintenance_and_preservation_costs": "Costs of keeping up the property until that sale.",
    "taxes_and_insurance": "Taxes and insurance paid until that sale.",
    "miscellaneous_expenses": "Other costs of that sale.",
    "actual_loss": "Result of the sale after a default, negative for a loss.",
    "cum_modification_cost": "Cost of all modifications, reported at closing.",
    "step_modification_flag": "Y if the modified rate rises in steps.",
    "payment_deferral": "Y payments deferred this month, P deferred earlier.",
    "eltv": "Unpaid balance as a percent of the property's estimated value.",
    "zero_bal_removal_upb": "Balance just before the loan closed.",
    "delinquent_accrued_int": "Interest still unpaid at the sale.",
    "disaster_delinq_flag": "Y if a disaster caused the arrears.",
    "borrower_assistance_status_code": "F forbearance, R repayment plan, T trial period.",
    "curr_month_modification_cost": "This month's cost of modifications.",
    "curr_int_upb": "Balance that bears interest.",
    # Model output columns.
    "status": "Why the row was set aside: missing_key, bad_value or superseded.",
    "curr_default": "1 if the loan is in default this month, else 0.",
    "ever_bad_one_year_default": "1 if one of the next twelve reports is in default; null if that is not yet known.",
    "prediction": "Predicted probability of default within a year.",
    "total_monthly_interest": "Interest paid in the month.",
    "total_current_upb": "Unpaid principal in the month.",
    "total_loans": "Distinct loans reported in the month.",
    "total_monthly_loss": "Result of the month's sales after default, negative for a loss.",
    "current_default_rate": "Share of the scored loans that are also reported in default.",
    "ever_bad_one_year_default_rate": "Share of the scored loans that defaulted within a year.",
    "predicted_ever_bad_one_year_default_rate": "Mean predicted probability of default within a year.",
}
