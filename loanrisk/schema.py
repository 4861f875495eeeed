"""Column groups and declared schemas of the lender's tables."""

LOAN_COLUMNS = (
    "loan_amnt",
    "term",
    "int_rate",
    "installment",
    "grade",
    "emp_length",
    "home_ownership",
    "annual_inc",
    "issue_d",
    "loan_status",
)
# Columns that the bulk and upload loaders require and retain. Only typed loads store the issue date.
REQUIRED_COLUMNS = tuple(name for name in LOAN_COLUMNS if name != "issue_d")

MEASURES = ("loan_amnt", "int_rate", "installment", "annual_inc")
CATEGORIES = ("grade", "home_ownership", "term")
FEATURES = MEASURES + CATEGORIES
DIMENSIONS = ("grade", "home_ownership", "loan_status")

LABEL = "default_flag"
PROBABILITY = "default_probability"

# Job statuses written to the run log.
STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

_LOAN_FIELDS = (
    "loan_amnt double, term string, int_rate double, installment double, grade string, "
    "emp_length string, home_ownership string, annual_inc double, issue_d date, loan_status string"
)
FEATURE_FIELDS = (
    "loan_amnt double, int_rate double, installment double, annual_inc double, "
    "grade string, home_ownership string, term string"
)

LOANS = f"id bigint, {_LOAN_FIELDS}"
LOADED_LOANS = (
    f"row_id bigint, file_id bigint, {_LOAN_FIELDS.replace('issue_d date, ', '')}"
)
LOAN_CHANGES = f"change_id bigint, id bigint, changed_at timestamp_ntz, is_deleted boolean, {_LOAN_FIELDS}"
RAW_LOANS = (
    "row_id bigint, file_id bigint, loan_ref string, loan_amnt string, term string, "
    "int_rate string, installment string, grade string, sub_grade string, emp_title string, "
    "emp_length string, home_ownership string, annual_inc string, issue_d string, "
    "loan_status string, purpose string, description string"
)
UPLOADS = (
    "upload_id bigint, uploaded_at timestamp_ntz, file_name string, header_line string"
)
UPLOAD_LINES = "line_id bigint, upload_id bigint, csv_line string"
APPLICATIONS = (
    "request_id bigint, received_at timestamp_ntz, caller_id bigint, body string"
)
PAST_SCORES = (
    f"score_id bigint, scored_on date, {FEATURE_FIELDS}, default_probability double, "
    "loan_status string"
)
RISK_SCORES = f"{FEATURE_FIELDS}, default_probability double, risk_score double, risk_segment string"
RUN_LOGS = "id bigint, job_name string, status string, run_timestamp timestamp_ntz, message string"
SELECTIONS = "selection_id bigint, grades array<string>, statuses array<string>"
