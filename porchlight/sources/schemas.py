"""Table schemas, allowed column values and key definitions."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()

CAMPAIGN_DAY_KEY = ["campaign_id", "run_date"]
LEDGER_KEY = [*CAMPAIGN_DAY_KEY, "renter_id"]
# For joins and sorts: Spark compares the first column before whole rows, so the high-cardinality column goes first.
RENTER_FIRST_LEDGER_KEY = ["renter_id", *CAMPAIGN_DAY_KEY]
RECIPIENT_KEY = ["renter_id", "campaign_id"]
RUN_KEY = [*CAMPAIGN_DAY_KEY, "dag_run_id"]
LANE_KEY = [*RUN_KEY, "lane"]
TRY_KEY = [*RUN_KEY, "task_id", "try_number"]
CALL_KEY = ["batch_id", "attempt"]
SAMPLE_KEY = ["host", "metric", "sampled_at"]
RUN_TOTALS = ["audience_count", "total_sent", "total_failed", "total_skipped"]


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


TABLE_SCHEMAS = {
    "renter_activity": _build_schema(
        renter_id=STRING,
        event_type=STRING,
        event_timestamp=TIMESTAMP,
        property_id=STRING,
        channel=STRING,
        utm_source=STRING,
    ),
    "renter_profiles": _build_schema(
        renter_id=STRING,
        email=STRING,
        phone=STRING,
        last_login=TIMESTAMP,
        subscription_status=STRING,
        sms_consent=BOOLEAN,
        email_consent=BOOLEAN,
        dnd_until=TIMESTAMP,
        created_at=TIMESTAMP,
    ),
    "suppression_list": _build_schema(
        renter_id=STRING, suppression_reason=STRING, suppressed_at=TIMESTAMP
    ),
    "renter_send_scores": _build_schema(
        renter_id=STRING,
        predicted_conversion_probability=DOUBLE,
        model_version=STRING,
        scored_at=TIMESTAMP,
    ),
    "campaign_config": _build_schema(
        campaign_id=STRING,
        segment=STRING,
        model_version=STRING,
        score_threshold=DOUBLE,
        timeout_action=STRING,
    ),
    "sent_ledger": _build_schema(campaign_id=STRING, run_date=DATE, renter_id=STRING),
    "campaign_runs": _build_schema(
        campaign_id=STRING,
        run_date=DATE,
        audience_count=BIGINT,
        total_sent=BIGINT,
        total_failed=BIGINT,
        total_skipped=BIGINT,
        elapsed_seconds=DOUBLE,
        dag_run_id=STRING,
        status=STRING,
    ),
    "task_runs": _build_schema(
        campaign_id=STRING,
        run_date=DATE,
        dag_run_id=STRING,
        task_id=STRING,
        try_number=INT,
        host=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        status=STRING,
    ),
    "send_attempts": _build_schema(
        campaign_id=STRING,
        run_date=DATE,
        dag_run_id=STRING,
        lane=INT,
        batch_id=BIGINT,
        attempt=INT,
        batch_size=INT,
        attempted_at=TIMESTAMP,
        status_code=INT,
        retry_after=STRING,
        latency_ms=DOUBLE,
        error=STRING,
        renter_ids=ArrayType(STRING),
    ),
    "provider_deliveries": _build_schema(
        message_id=STRING,
        campaign_id=STRING,
        run_date=DATE,
        renter_id=STRING,
        status=STRING,
        occurred_at=TIMESTAMP,
    ),
    "worker_files": _build_schema(path=STRING, host=STRING, content=STRING),
    "worker_metrics": _build_schema(
        host=STRING,
        worker_pool=STRING,
        metric=STRING,
        sampled_at=TIMESTAMP,
        value=DOUBLE,
    ),
}

NOTICES_SCHEMA = _build_schema(
    campaign_id=STRING, run_date=DATE, dag_run_id=STRING, kind=STRING, message=STRING
)
SEND_TOTALS_SCHEMA = _build_schema(
    campaign_id=STRING,
    run_date=DATE,
    dag_run_id=STRING,
    total_sent=BIGINT,
    total_failed=BIGINT,
    total_skipped=BIGINT,
    elapsed_seconds=DOUBLE,
    breaker_open=BOOLEAN,
    total_missed=BIGINT,
    status=STRING,
)
SEND_EVENTS_SCHEMA = _build_schema(
    batch_id=BIGINT,
    attempt=INT,
    event=STRING,
    level=STRING,
    campaign_id=STRING,
    run_date=DATE,
    batch_size=INT,
    status_code=INT,
    latency_ms=DOUBLE,
    error=STRING,
)

# The documented values of each enum column. Matching is case- and whitespace-sensitive.
ALLOWED_VALUES = {
    "event_type": (
        "page_view",
        "search",
        "application_start",
        "application_complete",
        "lease_signed",
    ),
    "channel": ("web", "ios", "android"),
    "subscription_status": ("active", "churned", "never_subscribed"),
    "suppression_reason": ("unsubscribed", "bounced", "complained", "dnc_registry"),
}
CONVERSION_EVENTS = ("application_complete", "lease_signed")
