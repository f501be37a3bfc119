-- uses: flagged_performance
SELECT * FROM flagged_performance WHERE loan_num IS NOT NULL AND month_reporting IS NOT NULL
