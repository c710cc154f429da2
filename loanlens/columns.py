"""Column names shared across the library."""

APPLICANT_ID = "sk_id_curr"
ACCOUNT_ID = "sk_id_bureau"  # an account at another lender
LOAN_ID = "sk_id_prev"  # a previous application to this lender, or the resulting loan
LABEL = "target"  # 1 is "bad" (repayment difficulty), 0 is "good"
SPLIT = "dataset_split"  # 'train' for labelled applicants, 'test' for unlabelled ones
ROLE = "split_role"  # the subset a labelled applicant is assigned to, such as 'holdout'
FOLD = "fold"

MODEL = "model_name"
COHORT = "cohort"  # 'development' (scored out of fold), 'holdout' or 'test'
SCORE = "predicted_probability"
SCORE_SET_KEYS = (MODEL, COHORT)
