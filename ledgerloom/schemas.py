"""Record layouts shared by the batch fact build and the message ingest."""

from __future__ import annotations

from pyspark.sql import types as T

# The 41 application fields in wire order (delimited and JSON messages, landed
# CSV files and the credit_application change log all use this order).
APPLICATION_FIELDS = [
    "cca_app_num", "cca_type", "cca_status", "cca_previous", "cca_name", "cca_street_number",
    "cca_street_name", "cca_street_type", "cca_street_suite", "cca_city", "cca_state", "cca_zip",
    "cca_market", "cca_order_type", "cca_phone", "cca_current_user", "cca_user_name", "cca_timestamp",
    "cca_num_of_phones", "cca_agent_code", "cca_region_ind", "cca_bill_city", "cca_bill_state", "cca_bill_zip",
    "cca_existing_mobile", "cca_conversion_mobile", "cca_cust_id_no", "cca_street_dir", "cca_po_box_num",
    "cca_rural_rte_num", "cca_rural_del_txt", "cca_cust_ctry_cd", "cca_bill_rural_del_txt", "cca_bill_ctry_cd",
    "cca_location_code", "cca_language_ind", "row_created", "row_updated", "ing_file_name",
    "file_commit_timestamp", "ing_primary_key",
]

# The short layout used by the 22-field delimited topics: positions 0 to 21.
SHORT_APPLICATION_FIELDS = APPLICATION_FIELDS[:22]

# Header columns of the space-delimited landed files.
SSV_FIELDS = ["cca_app_num", "cca_status", "cca_market", "cca_agent_code", "cca_num_of_phones", "cca_city"]

# Text layouts of times in the change logs.
BUSINESS_TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"
COMMIT_TIME_FORMAT = "yyyyMMddHHmmss"
NORMALIZED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def string_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


APPLICATION_SCHEMA = string_schema(APPLICATION_FIELDS)

# Message envelope as delivered by a topic source.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_commit_ts_min", T.TimestampType(), True),
    T.StructField("file_commit_ts_max", T.TimestampType(), True),
    T.StructField("create_ts", T.TimestampType(), True),
])

LANDED_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("file_modified", T.TimestampType(), True),
])

# Columns of the child change logs, in stored order.
DECISION_FIELDS = [
    "ccd_app_num", "ccd_seq_num", "ccd_user_name", "ccd_timestamp", "ccd_reason", "ccd_credit_class_s",
    "ccd_deposit_s", "ccd_credit_class_i", "ccd_deposit_i", "ccd_status", "ccd_bureau", "row_created",
    "row_updated", "file_commit_timestamp",
]
FRAUD_FIELDS = [
    "app_num", "source_system", "region_ind", "create_timestamp", "ip_address", "email_address",
    "upgrade_indicator", "connexus_ind_key", "connexus_address_key", "connexus_household_key",
    "connexus_confidence_code", "wave_pre_qual", "efx_id", "efx_global_id", "efx_domestic_id", "efx_parent_id",
    "efx_confidence_code", "efx_legal_entity_num", "efx_legal_entity_name", "wave_pre_qual_reason",
    "orig_app_for_dup", "orig_chan_name_for_dup", "orig_vision_outlet_for_dup", "prequal_app", "m2m_indicator",
    "m2m_lines_requested", "m2m_lines_eligible", "blended_score_app", "row_created", "row_updated",
    "file_commit_timestamp",
]
SCORECARD_FIELDS = [
    "app_num", "csc_timestamp", "model_name", "final_score", "s_credit_class", "s_deposit", "i_credit_class",
    "i_deposit", "credit_bureau", "cgsa", "update_timestamp", "vzt_step_down_flag", "nitp_score", "nitp_rc_1",
    "nitp_rc_2", "nitp_rc_3", "nitp_rc_4", "nitp_rc_5", "row_updated", "file_commit_timestamp",
]
