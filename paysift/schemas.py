"""Entity schemas shared by the jobs."""

from pyspark.sql import types as T

PAYMENTS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason_code", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("transaction_ts", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])
PAYMENT_COLUMNS = PAYMENTS.fieldNames()

MERCHANTS = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("risk_score", T.DecimalType(3, 1)),
    T.StructField("country_code", T.StringType()),
    T.StructField("onboard_date", T.DateType()),
    T.StructField("extra_metadata", T.StringType()),
])
MERCHANT_COLUMNS = MERCHANTS.fieldNames()

USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("created_at", T.DateType()),
])

LOCATIONS = T.StructType([
    T.StructField("location_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("postal_code", T.StringType()),
])

COMPLIANCE_RULES = T.StructType([
    T.StructField("region_id", T.StringType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("rule_value", T.StringType()),
    T.StructField("processing_date", T.StringType()),
])

METRICS = T.StructType([
    T.StructField("datasetName", T.StringType()),
    T.StructField("recordCount", T.LongType(), nullable=False),
    T.StructField("totalAmount", T.DoubleType()),
    T.StructField("processingTimestamp", T.TimestampType()),
])

# The eight fields of a payment message on the topic. Message names differ
# from the table: tx_id is transaction_id and failure_reason is reason_code.
MESSAGE = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("failure_reason", T.StringType()),
    T.StructField("payment_method", T.StringType()),
])
MESSAGE_COLUMNS = MESSAGE.fieldNames()

# Broker records as a topic source delivers them.
BROKER_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

GATEWAY_DROP = T.StructType(
    [T.StructField("drop_date", T.StringType()),
     T.StructField("file_name", T.StringType()),
     T.StructField("line_no", T.IntegerType())]
    + [T.StructField(name, T.StringType()) for name in (
        "txnId", "userRef", "merchantRef", "amt", "ccy", "state", "reason",
        "method", "eventTime", "clientIp", "deviceId", "userAgent")]
)

AD_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("ad_group", T.StringType()),
    T.StructField("keyword_type", T.StringType()),
    T.StructField("click_time", T.TimestampType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("click_cost", T.DoubleType()),
    T.StructField("is_fraud", T.LongType()),
])
AD_EVENT_COLUMNS = AD_EVENTS.fieldNames()

PAYMENT_INDEX = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("merchant_active_flag", T.BooleanType()),
    T.StructField("combined_risk_level", T.StringType()),
    T.StructField("index_created_at", T.TimestampType()),
    T.StructField("any_other_derived", T.MapType(T.StringType(), T.StringType())),
])
