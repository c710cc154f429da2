"""Explicit schemas for the source tables (in file column order) and for stored records."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BIGINT = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()


def _schema(*groups: tuple[DataType, str]) -> StructType:
    """Build a schema from ordered ``(data type, whitespace-separated column names)`` groups."""
    return StructType(
        [StructField(name, dtype) for dtype, names in groups for name in names.split()]
    )


# Attributes of the applicant's building; each has an average, a mode and a median column.
_BUILDING_MEASURES = """
    apartments basementarea years_beginexpluatation years_build commonarea elevators entrances
    floorsmax floorsmin landarea livingapartments livingarea nonlivingapartments nonlivingarea
""".split()
_BUILDING_COLUMNS = " ".join(
    f"{measure}_{stat}"
    for stat in ("avg", "mode", "medi")
    for measure in _BUILDING_MEASURES
)
_ENQUIRY_PERIODS = ("hour", "day", "week", "mon", "qrt", "year")

APPLICATION_TRAIN = _schema(
    (_BIGINT, "sk_id_curr target"),
    (_STRING, "name_contract_type code_gender flag_own_car flag_own_realty"),
    (_BIGINT, "cnt_children"),
    (_DOUBLE, "amt_income_total amt_credit amt_annuity amt_goods_price"),
    (_STRING, "name_type_suite name_income_type name_education_type"),
    (_STRING, "name_family_status name_housing_type"),
    (_DOUBLE, "region_population_relative"),
    (_BIGINT, "days_birth days_employed"),
    (_DOUBLE, "days_registration"),
    (_BIGINT, "days_id_publish"),
    (_DOUBLE, "own_car_age"),
    (
        _BIGINT,
        "flag_mobil flag_emp_phone flag_work_phone flag_cont_mobile flag_phone flag_email",
    ),
    (_STRING, "occupation_type"),
    (_DOUBLE, "cnt_fam_members"),
    (_BIGINT, "region_rating_client region_rating_client_w_city"),
    (_STRING, "weekday_appr_process_start"),
    (_BIGINT, "hour_appr_process_start"),
    (
        _BIGINT,
        "reg_region_not_live_region reg_region_not_work_region live_region_not_work_region",
    ),
    (_BIGINT, "reg_city_not_live_city reg_city_not_work_city live_city_not_work_city"),
    (_STRING, "organization_type"),
    (_DOUBLE, "ext_source_1 ext_source_2 ext_source_3"),
    (_DOUBLE, _BUILDING_COLUMNS),
    (_STRING, "fondkapremont_mode housetype_mode"),
    (_DOUBLE, "totalarea_mode"),
    (_STRING, "wallsmaterial_mode"),
    (BooleanType(), "emergencystate_mode"),
    (_DOUBLE, "obs_30_cnt_social_circle def_30_cnt_social_circle"),
    (
        _DOUBLE,
        "obs_60_cnt_social_circle def_60_cnt_social_circle days_last_phone_change",
    ),
    (_BIGINT, " ".join(f"flag_document_{number}" for number in range(2, 22))),
    (
        _DOUBLE,
        " ".join(f"amt_req_credit_bureau_{period}" for period in _ENQUIRY_PERIODS),
    ),
)
APPLICATION_TEST = StructType(
    [field for field in APPLICATION_TRAIN if field.name != "target"]
)

BUREAU = _schema(
    (_BIGINT, "sk_id_bureau sk_id_curr"),
    (_STRING, "credit_active credit_currency"),
    (_BIGINT, "days_credit credit_day_overdue"),
    (_DOUBLE, "days_credit_enddate days_enddate_fact amt_credit_max_overdue"),
    (_BIGINT, "cnt_credit_prolong"),
    (
        _DOUBLE,
        "amt_credit_sum amt_credit_sum_debt amt_credit_sum_limit amt_credit_sum_overdue",
    ),
    (_STRING, "credit_type"),
    (_BIGINT, "days_credit_update"),
    (_DOUBLE, "amt_annuity"),
)
BUREAU_BALANCE = _schema((_BIGINT, "sk_id_bureau months_balance"), (_STRING, "status"))
PREVIOUS_APPLICATION = _schema(
    (_BIGINT, "sk_id_prev sk_id_curr"),
    (_STRING, "name_contract_type"),
    (_DOUBLE, "amt_annuity amt_application amt_credit amt_down_payment"),
    (_STRING, "name_contract_status"),
    (_BIGINT, "days_decision"),
    (_STRING, "name_portfolio channel_type"),
    (_DOUBLE, "cnt_payment"),
)
POS_CASH_BALANCE = _schema(
    (_BIGINT, "sk_id_prev sk_id_curr months_balance"),
    (_DOUBLE, "cnt_instalment cnt_instalment_future"),
    (_STRING, "name_contract_status"),
    (_BIGINT, "sk_dpd sk_dpd_def"),
)
CREDIT_CARD_BALANCE = _schema(
    (_BIGINT, "sk_id_prev sk_id_curr months_balance"),
    (_DOUBLE, "amt_balance"),
    (_BIGINT, "amt_credit_limit_actual"),
    (_DOUBLE, "amt_drawings_current amt_payment_total_current amt_total_receivable"),
    (_BIGINT, "cnt_drawings_current"),
    (_STRING, "name_contract_status"),
    (_BIGINT, "sk_dpd sk_dpd_def"),
)
INSTALLMENTS_PAYMENTS = _schema(
    (_BIGINT, "sk_id_prev sk_id_curr"),
    (_DOUBLE, "num_instalment_version"),
    (_BIGINT, "num_instalment_number"),
    (_DOUBLE, "days_instalment days_entry_payment amt_instalment amt_payment"),
)
SAMPLE_SUBMISSION = _schema((_BIGINT, "sk_id_curr"), (_DOUBLE, "target"))

SOURCE_SCHEMAS = {
    "application_train": APPLICATION_TRAIN,
    "application_test": APPLICATION_TEST,
    "bureau": BUREAU,
    "bureau_balance": BUREAU_BALANCE,
    "previous_application": PREVIOUS_APPLICATION,
    "pos_cash_balance": POS_CASH_BALANCE,
    "credit_card_balance": CREDIT_CARD_BALANCE,
    "installments_payments": INSTALLMENTS_PAYMENTS,
    "sample_submission": SAMPLE_SUBMISSION,
}

MODEL_SCORES = _schema(
    (_BIGINT, "sk_id_curr"),
    (_STRING, "model_name cohort"),
    (_BIGINT, "target"),
    (_DOUBLE, "predicted_probability"),
)
DELIVERY_LINES = _schema(
    (_STRING, "file_name"),
    (_BIGINT, "line_number"),
    (TimestampType(), "sent_at"),
    (_STRING, "line_text"),
)
TABLE_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "model_scores": MODEL_SCORES,
    "bureau_delivery_lines": DELIVERY_LINES,
}

RUN_METRICS = _schema(
    (_DOUBLE, "roc_auc pr_auc ks ks_threshold brier_score log_loss"),
    (_DOUBLE, "precision recall f1 balanced_accuracy"),
)
RUN_CONFUSION = _schema(
    (_BIGINT, "true_negative false_positive false_negative true_positive")
)
RUN_RECORD = _schema(
    (_STRING, "model_name"),
    (TimestampType(), "recorded_at"),
    (_BIGINT, "validation_rows test_rows"),
    (_DOUBLE, "validation_positive_rate"),
    (RUN_METRICS, "metrics"),
    (RUN_CONFUSION, "confusion"),
    (MapType(_STRING, _STRING), "details"),
)
