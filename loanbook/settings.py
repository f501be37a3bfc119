"""Default arguments for the predefined queries. The underlying jobs accept all of these as parameters."""

from datetime import date

# The load date assigned to new rows.
RUN_DATE = date(2024, 12, 1)
# The first vintage year that a new release reloads.
START_YEAR = 2015
# The vintage years staged in the audit tables, pending validation and publishing.
PENDING_YEARS = (2013, 2014)
# The vintage year used to simulate a load failure and restart.
SIMULATED_FAILURE_YEAR = 2023
# When simulating a blocked release, vintage years before this one are repaired a day earlier than the rest.
FINAL_REPAIR_START_YEAR = 2020
# The first month scored by a newly fitted scorecard on the dashboard.
ROLLOUT_START = date(2019, 1, 31)
# The first month of examples used to evaluate yearly retraining.
FIRST_VALIDATED_MONTH = date(2015, 1, 31)
