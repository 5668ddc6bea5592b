"""The credit-application fact: four change logs, three code lookups, 86 columns.

Change logs and their version order (every key descending, NULLs last):

* ``credit_application`` by ``cca_app_num``: row updated, then commit;
* ``credit_decision`` by ``ccd_app_num``: sequence number as stored text
  (so ``'9'`` beats ``'10'``), decision time, row created, row updated, commit;
* ``credit_app_fraud_dtl`` by ``app_num``: row created, row updated, commit;
* ``scorecard`` by ``app_num``: business update time falling back to row
  updated only when NULL (the fallback happens before parsing), then commit.

Versions that tie on all of these resolve to the greatest ingest key, decision
status, blended score or final score.

Applications need a decision; fraud details, scorecards and lookups are optional.
The fact is stored as ORC with Snappy, partitioned by ``app_ts_dt_hr``.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.functions import hour_key, normalize_time, number_or, parse_business_time, parse_commit_time, prefix
from ledgerloom.plans.fact import Child, ChangeLog, FactSpec, Lookup, SortKey

APPLICATION_LOG = ChangeLog(
    "credit_application", "cca_app_num",
    (SortKey(("row_updated",), "business"), SortKey(("file_commit_timestamp",), "commit")),
    prefer=("ing_primary_key",), tiebreak=("ing_primary_key",),
)

DECISION_LOG = ChangeLog(
    "credit_decision", "ccd_app_num",
    (SortKey(("ccd_seq_num",)), SortKey(("ccd_timestamp",), "business"), SortKey(("row_created",), "business"),
     SortKey(("row_updated",), "business"), SortKey(("file_commit_timestamp",), "commit")),
    prefer=("ccd_status",),
)

FRAUD_LOG = ChangeLog(
    "credit_app_fraud_dtl", "app_num",
    (SortKey(("row_created",), "business"), SortKey(("row_updated",), "business"),
     SortKey(("file_commit_timestamp",), "commit")),
    prefer=("blended_score_app",),
)

SCORECARD_LOG = ChangeLog(
    "scorecard", "app_num",
    (SortKey(("update_timestamp", "row_updated"), "business"), SortKey(("file_commit_timestamp",), "commit")),
    prefer=("final_score",),
)

STATUS_LOOKUP = Lookup("cca_status", "cca_status", "cca_status", ("cca_status_desc",))
REASON_LOOKUP = Lookup("ccd_reason", "ccd_reason", "ccd_reason", ("ccd_reason_desc",))
CLASS_LOOKUP = Lookup("ccd_credit_class", "ccd_credit_class_s", "ccd_credit_class",
                      ("num_lines_apprvd", "deposit_lvl", "ccd_credit_class_desc", "dpp_down_pmt_reqd",
                       "spend_limit", "bta_limit"))


def _copy(name):
    return lambda: F.col(name)


def _business(name):
    return lambda: parse_business_time(name)


# Fact columns in table order: copied application columns, the status
# description, decision columns, class attributes, derived application
# columns, fraud detail, scorecard, the commit time and the partition key.
_APPLICATION_COPIES = [
    "cca_app_num", "cca_type", "cca_status", "cca_previous", "cca_city", "cca_state", "cca_zip", "cca_market",
    "cca_order_type", "cca_current_user", "cca_user_name",
]
_APPLICATION_TAIL = [
    "cca_agent_code", "cca_region_ind", "cca_existing_mobile", "cca_conversion_mobile", "cca_cust_id_no",
    "cca_location_code", "cca_language_ind",
]
_DECISION_HEAD = ["ccd_seq_num", "ccd_user_name"]
_DECISION_TAIL = ["ccd_reason", "ccd_credit_class_s", "ccd_deposit_s", "ccd_credit_class_i", "ccd_deposit_i",
                  "ccd_status", "ccd_bureau"]
_FRAUD_AFTER_TIME = [
    "ip_address", "email_address", "upgrade_indicator", "connexus_ind_key", "connexus_address_key",
    "connexus_household_key", "connexus_confidence_code", "wave_pre_qual", "efx_id", "efx_global_id",
    "efx_domestic_id", "efx_parent_id", "efx_confidence_code", "efx_legal_entity_num", "efx_legal_entity_name",
    "wave_pre_qual_reason", "orig_app_for_dup", "orig_chan_name_for_dup", "orig_vision_outlet_for_dup",
    "prequal_app", "m2m_indicator", "m2m_lines_requested", "m2m_lines_eligible", "blended_score_app",
]
_SCORE_MIDDLE = ["model_name", "final_score", "s_credit_class", "s_deposit", "i_credit_class", "i_deposit",
                 "credit_bureau", "cgsa"]
_SCORE_TAIL = ["vzt_step_down_flag", "nitp_score", "nitp_rc_1", "nitp_rc_2", "nitp_rc_3", "nitp_rc_4", "nitp_rc_5"]

FACT_PROJECTION = (
    *[(c, "string", _copy(c)) for c in _APPLICATION_COPIES],
    ("cca_timestamp", "timestamp", _business("cca_timestamp")),
    ("cca_num_of_phones", "double", lambda: number_or("cca_num_of_phones")),
    *[(c, "string", _copy(c)) for c in _APPLICATION_TAIL],
    ("cca_status_desc", "string", _copy("cca_status_desc")),
    *[(c, "string", _copy(c)) for c in _DECISION_HEAD],
    ("ccd_timestamp", "timestamp", _business("ccd_timestamp")),
    *[(c, "string", _copy(c)) for c in _DECISION_TAIL],
    ("ccd_reason_desc", "string", _copy("ccd_reason_desc")),
    ("num_lines_apprvd", "bigint", _copy("num_lines_apprvd")),
    *[(c, "string", _copy(c)) for c in ("deposit_lvl", "ccd_credit_class_desc", "dpp_down_pmt_reqd",
                                        "spend_limit", "bta_limit")],
    ("textapplicationdate", "timestamp", _business("cca_timestamp")),
    ("zip5", "string", lambda: prefix("cca_zip", 5)),
    ("source_system", "string", _copy("source_system")),
    ("region_ind", "string", _copy("region_ind")),
    ("create_timestamp", "timestamp", _business("create_timestamp")),
    *[(c, "string", _copy(c)) for c in _FRAUD_AFTER_TIME],
    ("csc_timestamp", "string", lambda: normalize_time("csc_timestamp")),
    *[(c, "string", _copy(c)) for c in _SCORE_MIDDLE],
    ("update_timestamp", "string", lambda: normalize_time("update_timestamp")),
    *[(c, "string", _copy(c)) for c in _SCORE_TAIL],
    ("cca_file_commit_ts", "timestamp", lambda: parse_commit_time("file_commit_timestamp")),
    ("app_ts_dt_hr", "string", lambda: hour_key("cca_timestamp")),
)

CREDIT_FACT = FactSpec(
    base=APPLICATION_LOG,
    commit="file_commit_timestamp",
    partition_source="cca_timestamp",
    partition_column="app_ts_dt_hr",
    children=(Child(DECISION_LOG, True), Child(FRAUD_LOG, False), Child(SCORECARD_LOG, False)),
    lookups=(STATUS_LOOKUP, REASON_LOOKUP, CLASS_LOOKUP),
    projection=FACT_PROJECTION,
)

# Every table the fact build reads.
FACT_SOURCES = ("credit_application", "credit_decision", "credit_app_fraud_dtl", "scorecard",
                "cca_status", "ccd_reason", "ccd_credit_class")
